-- Fact grains stored more than once.
SELECT invoice_id, datetime_id, product_id, customer_id, price,
       CAST(COUNT(*) AS BIGINT) AS copies,
       MIN(invoice_key) AS first_invoice_key,
       CAST(SUM(quantity) - arg_min(quantity, invoice_key) AS BIGINT) AS extra_quantity
FROM fact_invoices
GROUP BY invoice_id, datetime_id, product_id, customer_id, price
HAVING COUNT(*) > 1
