-- Per customer country, products dense-ranked by units; ranks up to five.
WITH grouped AS (
    SELECT c.country, p.product_id, p.description,
           CAST(SUM(f.quantity) AS BIGINT) AS number_of_product_sold
    FROM fact_invoices f
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.country, p.product_id, p.description
), ranked AS (
    SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY country ORDER BY number_of_product_sold DESC) AS INTEGER) AS rank
    FROM grouped
)
SELECT country, product_id, description, number_of_product_sold, rank
FROM ranked WHERE rank <= 5
ORDER BY country ASC NULLS FIRST, rank, product_id ASC NULLS FIRST, description ASC NULLS FIRST
