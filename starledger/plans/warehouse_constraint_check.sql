-- Stored rows breaking each key, width and foreign-key rule.
WITH dup AS (
    SELECT 'dim_customer' AS t, COALESCE(SUM(n), 0) AS v FROM (SELECT COUNT(*) n FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'dim_date', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM dim_date WHERE datetime_id IS NOT NULL GROUP BY datetime_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'dim_product', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'fact_invoices', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM fact_invoices WHERE invoice_key IS NOT NULL GROUP BY invoice_key HAVING COUNT(*) > 1)
)
SELECT 'dim_customer' AS table_name, 'null_key' AS reason, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer', 'country_too_long', COUNT(*) FILTER (WHERE length(country) > 30) FROM dim_customer
UNION ALL SELECT 'dim_date', 'null_key', COUNT(*) FILTER (WHERE datetime_id IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'datetime_id_too_long', COUNT(*) FILTER (WHERE length(datetime_id) > 15) FROM dim_date
UNION ALL SELECT 'dim_date', 'day_name_too_long', COUNT(*) FILTER (WHERE length(day_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_product', 'null_key', COUNT(*) FILTER (WHERE product_id IS NULL) FROM dim_product
UNION ALL SELECT 'dim_product', 'product_id_too_long', COUNT(*) FILTER (WHERE length(product_id) > 15) FROM dim_product
UNION ALL SELECT 'dim_product', 'description_too_long', COUNT(*) FILTER (WHERE length(description) > 40) FROM dim_product
UNION ALL SELECT 'fact_invoices', 'null_key', COUNT(*) FILTER (WHERE invoice_key IS NULL) FROM fact_invoices
UNION ALL SELECT 'fact_invoices', 'invoice_id_too_long', COUNT(*) FILTER (WHERE length(invoice_id) > 10) FROM fact_invoices
UNION ALL SELECT 'fact_invoices', 'datetime_id_too_long', COUNT(*) FILTER (WHERE length(datetime_id) > 15) FROM fact_invoices
UNION ALL SELECT 'fact_invoices', 'product_id_too_long', COUNT(*) FILTER (WHERE length(product_id) > 15) FROM fact_invoices
UNION ALL SELECT t, 'duplicate_key', CAST(v AS BIGINT) FROM dup
UNION ALL SELECT 'fact_invoices', 'missing_customer', COUNT(*) FROM fact_invoices f
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'fact_invoices', 'missing_date', COUNT(*) FROM fact_invoices f
    WHERE datetime_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.datetime_id = f.datetime_id)
UNION ALL SELECT 'fact_invoices', 'missing_product', COUNT(*) FROM fact_invoices f
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
