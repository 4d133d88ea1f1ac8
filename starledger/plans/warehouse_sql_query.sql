-- Revenue, units and distinct buyers per customer country and month.
SELECT c.country, d.year, d.month,
       CAST(SUM(CAST(f.total AS DECIMAL(28,10))) AS DOUBLE) AS revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS units,
       COUNT(DISTINCT f.customer_id) AS buyers
FROM fact_invoices f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_date d ON f.datetime_id = d.datetime_id
GROUP BY c.country, d.year, d.month
