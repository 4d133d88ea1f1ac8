-- Ten best-selling products by units, per code and description.
SELECT p.product_id, p.description, CAST(SUM(f.quantity) AS BIGINT) AS quantity
FROM fact_invoices f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.description
ORDER BY quantity DESC, p.product_id ASC NULLS FIRST, p.description ASC NULLS FIRST
LIMIT 10
