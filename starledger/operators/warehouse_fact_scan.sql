-- Every stored fact row, unchanged.
SELECT * FROM fact_invoices
