-- Rows and missing values per column of the dimensions built from the feed.
WITH lines AS (
    SELECT DISTINCT * FROM invoice_lines
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                   THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ts
    FROM lines
), dim_customer_b AS (
    SELECT CustomerID AS customer_id, Country AS country FROM timed
    WHERE CustomerID IS NOT NULL AND Country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY src_file DESC, line_no DESC) = 1
), dim_date_b AS (
    SELECT DISTINCT strftime(ts, '%Y%m%d%H%M') AS datetime_id, ts AS datetime,
           CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter,
           CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
           CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
           dayname(ts) AS day_name
    FROM timed WHERE ts IS NOT NULL
), dim_product_b AS (
    SELECT StockCode AS product_id, replace(Description, '''', '') AS description FROM timed
    WHERE UnitPrice > 0 AND StockCode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY src_file DESC, line_no DESC) = 1
), consolidated AS (
    SELECT InvoiceNo AS invoice_id, strftime(ts, '%Y%m%d%H%M') AS datetime_id, StockCode AS product_id,
           CustomerID AS customer_id, UnitPrice AS price,
           CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS quantity
    FROM timed
    WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND CustomerID IS NOT NULL
      AND UnitPrice IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), facts_b AS (
    SELECT invoice_id, datetime_id, product_id, customer_id, CAST(quantity AS INTEGER) AS quantity, price,
           CAST(quantity AS DOUBLE) * price AS total
    FROM consolidated
    WHERE customer_id > 0 AND quantity > 0 AND price > 0
      AND datetime_id IN (SELECT datetime_id FROM dim_date_b)
      AND product_id IN (SELECT product_id FROM dim_product_b)
      AND customer_id IN (SELECT customer_id FROM dim_customer_b)
)
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("customer_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("customer_id") AS BIGINT) AS nulls FROM dim_customer_b
UNION ALL
SELECT 'dim_customer' AS table_name, 'country' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("country") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("country") AS BIGINT) AS nulls FROM dim_customer_b
UNION ALL
SELECT 'dim_date' AS table_name, 'datetime_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("datetime_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("datetime_id") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_date' AS table_name, 'datetime' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("datetime") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("datetime") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_date' AS table_name, 'year' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("year") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("year") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("quarter") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("quarter") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_date' AS table_name, 'month' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("month") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("month") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_date' AS table_name, 'day' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("day") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("day") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_date' AS table_name, 'hour' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("hour") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("hour") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_date' AS table_name, 'minute' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("minute") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("minute") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_date' AS table_name, 'day_name' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("day_name") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("day_name") AS BIGINT) AS nulls FROM dim_date_b
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("product_id") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("product_id") AS BIGINT) AS nulls FROM dim_product_b
UNION ALL
SELECT 'dim_product' AS table_name, 'description' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("description") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("description") AS BIGINT) AS nulls FROM dim_product_b
