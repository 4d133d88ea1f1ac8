-- Sales of the feed that cannot become facts, one row per sale and reason.
WITH lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN strftime(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'), '%Y%m%d%H%M') END AS datetime_id
    FROM invoice_lines
), sales AS (
    SELECT InvoiceNo AS invoice_id, datetime_id, StockCode AS product_id, CustomerID AS customer_id,
           UnitPrice AS price, CAST(SUM(Quantity) AS BIGINT) AS quantity
    FROM lines
    WHERE InvoiceNo IS NOT NULL AND datetime_id IS NOT NULL AND StockCode IS NOT NULL
      AND CustomerID > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)
    GROUP BY ALL
    HAVING SUM(Quantity) > 0
), customers AS (
    SELECT CustomerID AS id, length(arg_max(Country, (src_file, line_no))) <= 30 AS fits
    FROM lines WHERE CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY 1
), last_priced AS (
    SELECT StockCode AS id, max((src_file, line_no)) AS place
    FROM lines WHERE StockCode IS NOT NULL AND UnitPrice > 0 GROUP BY 1
), products AS (
    SELECT id, length(id) <= 15 AND coalesce(length(replace(Description, '''', '')) <= 40, true) AS fits
    FROM last_priced JOIN lines ON StockCode = id AND (src_file, line_no) = place
), reasons AS (
    SELECT s.*, 'missing_customer' AS reason, c.id IS NOT NULL AS dimension_rejected
    FROM sales s LEFT JOIN customers c ON c.id = customer_id
    WHERE NOT coalesce(c.fits, false) AND NOT EXISTS (FROM dim_customer d WHERE d.customer_id = s.customer_id)
    UNION ALL
    SELECT s.*, 'missing_product', p.id IS NOT NULL
    FROM sales s LEFT JOIN products p ON p.id = product_id
    WHERE NOT coalesce(p.fits, false) AND NOT EXISTS (FROM dim_product d WHERE d.product_id = s.product_id)
    UNION ALL
    SELECT *, 'invoice_id_too_long', false FROM sales WHERE length(invoice_id) > 10
    UNION ALL
    SELECT *, 'product_id_too_long', false FROM sales WHERE length(product_id) > 15
)
SELECT invoice_id, datetime_id, product_id, customer_id, price, reason, dimension_rejected,
       quantity, quantity * price AS total
FROM reasons
