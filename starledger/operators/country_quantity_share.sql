-- Each customer country's share of all units sold, in percent.
WITH grouped AS (
    SELECT c.country, CAST(SUM(f.quantity) AS BIGINT) AS quantity
    FROM fact_invoices f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.country
)
SELECT country, quantity, 100.0 * quantity / (SELECT SUM(quantity) FROM grouped) AS pct
FROM grouped
