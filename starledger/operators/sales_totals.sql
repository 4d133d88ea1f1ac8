-- Grand total revenue (exact decimal sum) and the number of fact rows.
SELECT CAST(SUM(CAST(total AS DECIMAL(28,10))) AS DOUBLE) AS total_revenue,
       CAST(COUNT(*) AS BIGINT) AS number_of_invoices
FROM fact_invoices
