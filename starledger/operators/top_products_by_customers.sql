-- Ten products bought by the most distinct customers.
SELECT p.product_id, p.description,
       CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS number_of_customer_bought
FROM fact_invoices f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.description
ORDER BY number_of_customer_bought DESC, p.product_id ASC NULLS FIRST, p.description ASC NULLS FIRST
LIMIT 10
