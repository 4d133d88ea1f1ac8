-- Ten customer countries with the most units sold.
SELECT c.country, CAST(SUM(f.quantity) AS BIGINT) AS sum_quantity_product_sold
FROM fact_invoices f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.country
ORDER BY sum_quantity_product_sold DESC, c.country ASC NULLS FIRST
LIMIT 10
