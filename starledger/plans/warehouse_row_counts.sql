-- Row count of each warehouse table.
SELECT 'dim_customer' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM dim_customer
UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date
UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'fact_invoices', COUNT(*) FROM fact_invoices
