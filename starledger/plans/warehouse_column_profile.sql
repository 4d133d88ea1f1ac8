-- Type, rows and missing values per column of the stored tables.
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("customer_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("customer_id") AS BIGINT) AS nulls FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'country' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("country") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("country") AS BIGINT) AS nulls FROM dim_customer
UNION ALL
SELECT 'dim_date' AS table_name, 'datetime_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("datetime_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("datetime_id") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'datetime' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("datetime") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("datetime") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'year' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("year") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("year") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("quarter") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("quarter") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("month") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("month") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("day") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("day") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'hour' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("hour") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("hour") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'minute' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("minute") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("minute") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'day_name' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("day_name") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("day_name") AS BIGINT) AS nulls FROM dim_date
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("product_id") AS BIGINT) AS nulls FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'description' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("description") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("description") AS BIGINT) AS nulls FROM dim_product
UNION ALL
SELECT 'fact_invoices' AS table_name, 'invoice_key' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("invoice_key") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("invoice_key") AS BIGINT) AS nulls FROM fact_invoices
UNION ALL
SELECT 'fact_invoices' AS table_name, 'invoice_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("invoice_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("invoice_id") AS BIGINT) AS nulls FROM fact_invoices
UNION ALL
SELECT 'fact_invoices' AS table_name, 'datetime_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("datetime_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("datetime_id") AS BIGINT) AS nulls FROM fact_invoices
UNION ALL
SELECT 'fact_invoices' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("product_id") AS BIGINT) AS nulls FROM fact_invoices
UNION ALL
SELECT 'fact_invoices' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("customer_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("customer_id") AS BIGINT) AS nulls FROM fact_invoices
UNION ALL
SELECT 'fact_invoices' AS table_name, 'quantity' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("quantity") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("quantity") AS BIGINT) AS nulls FROM fact_invoices
UNION ALL
SELECT 'fact_invoices' AS table_name, 'price' AS column_name, 'double' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("price") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("price") AS BIGINT) AS nulls FROM fact_invoices
UNION ALL
SELECT 'fact_invoices' AS table_name, 'total' AS column_name, 'double' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("total") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("total") AS BIGINT) AS nulls FROM fact_invoices
