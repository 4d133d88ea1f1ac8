-- Width-rule rejects among the candidate rows of each table.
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
SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, 'country_too_long' AS reason FROM dim_customer_b WHERE length(country) > 30
UNION ALL SELECT 'dim_date', datetime_id, 'datetime_id_too_long' FROM dim_date_b WHERE length(datetime_id) > 15
UNION ALL SELECT 'dim_date', datetime_id, 'day_name_too_long' FROM dim_date_b WHERE length(day_name) > 10
UNION ALL SELECT 'dim_product', product_id, 'product_id_too_long' FROM dim_product_b WHERE length(product_id) > 15
UNION ALL SELECT 'dim_product', product_id, 'description_too_long' FROM dim_product_b WHERE length(description) > 40
UNION ALL SELECT 'fact_invoices', concat_ws('|', invoice_id, datetime_id, product_id, CAST(customer_id AS VARCHAR), CAST(price AS VARCHAR)), r
FROM facts_b, (SELECT unnest(['invoice_id_too_long', 'datetime_id_too_long', 'product_id_too_long']) AS r) rules
WHERE (r = 'invoice_id_too_long' AND length(invoice_id) > 10)
   OR (r = 'datetime_id_too_long' AND length(datetime_id) > 15)
   OR (r = 'product_id_too_long' AND length(product_id) > 15)
