-- RFM segments of every customer of the warehouse rebuilt from the feed.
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
), rebuilt_facts AS (
    SELECT * FROM consolidated
    WHERE customer_id > 0 AND quantity > 0 AND price > 0
      AND datetime_id IN (SELECT datetime_id FROM acc_date)
      AND product_id IN (SELECT product_id FROM acc_product)
      AND customer_id IN (SELECT customer_id FROM acc_customer)
      AND length(invoice_id) <= 10 AND length(datetime_id) <= 15 AND length(product_id) <= 15
), rb_fact AS (
    SELECT invoice_id, datetime_id, product_id, customer_id, CAST(quantity AS INTEGER) AS quantity, price,
           CAST(quantity AS DOUBLE) * price AS total
    FROM rebuilt_facts
), dated AS (
    SELECT f.*, d.datetime FROM rb_fact f JOIN acc_date d ON f.datetime_id = d.datetime_id
), anchor AS (SELECT MAX(datetime) AS a FROM dated),
metrics AS (
    SELECT x.customer_id,
           CAST(date_sub('day', MAX(x.datetime), (SELECT a FROM anchor)) AS BIGINT) AS recency,
           CAST(COUNT(DISTINCT x.invoice_id) AS BIGINT) AS frequency,
           CAST(SUM(CAST(x.total AS DECIMAL(28,10))) AS DOUBLE) AS monetary
    FROM dated x JOIN acc_customer c ON x.customer_id = c.customer_id
    GROUP BY x.customer_id
), tiles AS (
    SELECT *,
           CAST(NTILE(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
           CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(NTILE(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
    FROM metrics
), scores AS (
    SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
           CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
    FROM tiles
), segments AS (
    SELECT *, CASE
        WHEN r_score <= 2 AND f_score <= 2 THEN 'hibernating'
        WHEN r_score <= 2 AND f_score <= 4 THEN 'at_Risk'
        WHEN r_score <= 2 THEN 'cant_loose'
        WHEN r_score = 3 AND f_score <= 2 THEN 'about_to_sleep'
        WHEN r_score = 3 AND f_score = 3 THEN 'need_attention'
        WHEN r_score = 3 THEN 'loyal_customers'
        WHEN r_score = 4 AND f_score = 1 THEN 'promising'
        WHEN r_score = 4 AND f_score <= 3 THEN 'potential_loyalists'
        WHEN r_score = 4 THEN 'loyal_customers'
        WHEN f_score = 1 THEN 'new_customers'
        WHEN f_score <= 3 THEN 'potential_loyalists'
        ELSE 'champions' END AS rfm_segment
    FROM scores
)
SELECT * FROM segments
