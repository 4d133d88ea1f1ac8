-- Ten customer countries with the highest revenue.
SELECT c.country,
       CAST(SUM(CAST(f.total AS DECIMAL(28,10))) AS DOUBLE) AS revenue
FROM fact_invoices f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.country
ORDER BY revenue DESC, c.country ASC NULLS FIRST
LIMIT 10
