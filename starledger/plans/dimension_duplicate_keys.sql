-- Primary-key values held by more than one dimension row.
SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_date', datetime_id, COUNT(*) FROM dim_date WHERE datetime_id IS NOT NULL GROUP BY datetime_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_product', product_id, COUNT(*) FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
