-- Customers from today's feed that dim_customer lacks.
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
), acc_customer AS (
    SELECT * FROM dim_customer_b WHERE length(country) <= 30 OR country IS NULL
), acc_date AS (
    SELECT * FROM dim_date_b WHERE (length(datetime_id) <= 15 OR datetime_id IS NULL) AND (length(day_name) <= 10 OR day_name IS NULL)
), acc_product AS (
    SELECT * FROM dim_product_b WHERE (length(product_id) <= 15 OR product_id IS NULL) AND (length(description) <= 40 OR description IS NULL)
), new_customer AS (
    SELECT * FROM acc_customer WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
), new_date AS (
    SELECT * FROM acc_date WHERE datetime_id NOT IN (SELECT datetime_id FROM dim_date WHERE datetime_id IS NOT NULL)
), new_product AS (
    SELECT * FROM acc_product WHERE product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
), fact_cand AS (
    SELECT invoice_id, datetime_id, product_id, customer_id, CAST(quantity AS INTEGER) AS quantity, price,
           CAST(quantity AS DOUBLE) * price AS total
    FROM consolidated
    WHERE customer_id > 0 AND quantity > 0 AND price > 0
      AND datetime_id IN (SELECT datetime_id FROM dim_date UNION SELECT datetime_id FROM new_date)
      AND product_id IN (SELECT product_id FROM dim_product UNION SELECT product_id FROM new_product)
      AND customer_id IN (SELECT customer_id FROM dim_customer UNION SELECT customer_id FROM new_customer)
      AND (length(invoice_id) <= 10) AND (length(datetime_id) <= 15) AND (length(product_id) <= 15)
), stored_max AS (SELECT COALESCE(MAX(invoice_key), 0) AS m FROM fact_invoices)
SELECT * FROM new_customer
