-- Sales by month, country and product with all subtotals.
SELECT GROUPING(d.year) = 1 AS all_months, GROUPING(c.country) = 1 AS all_countries, GROUPING(f.product_id) = 1 AS all_products,
       d.year, d.month, c.country, f.product_id,
       CAST(SUM(CAST(f.total AS DECIMAL(28,10))) AS DOUBLE) AS total,
       CAST(SUM(f.quantity) AS BIGINT) AS number_of_product_sold,
       COUNT(DISTINCT f.invoice_id) AS number_of_invoice, COUNT(DISTINCT f.customer_id) AS number_of_customer
FROM fact_invoices f JOIN dim_customer c USING (customer_id) JOIN dim_date d USING (datetime_id)
GROUP BY CUBE ((d.year, d.month), c.country, f.product_id)
HAVING COUNT(*) > 0
