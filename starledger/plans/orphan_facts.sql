-- Fact rows whose product, customer or minute has no dimension row.
SELECT invoice_key, 'product' AS dimension, product_id AS key_value FROM fact_invoices f
WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT invoice_key, 'customer', CAST(customer_id AS VARCHAR) FROM fact_invoices f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT invoice_key, 'date', datetime_id FROM fact_invoices f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.datetime_id = f.datetime_id)
