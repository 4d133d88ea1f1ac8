-- Ten product descriptions with the highest revenue.
SELECT p.description,
       CAST(SUM(CAST(f.total AS DECIMAL(28,10))) AS DOUBLE) AS revenue
FROM fact_invoices f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.description
ORDER BY revenue DESC, p.description ASC NULLS FIRST
LIMIT 10
