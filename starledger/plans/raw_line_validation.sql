-- Lines that cannot become warehouse rows, one row per failed rule.
WITH lines AS (
    SELECT DISTINCT * FROM invoice_lines
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                   THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ts
    FROM lines
)
SELECT src_file, line_no, 'invalid_date' AS reason FROM timed WHERE ts IS NULL
UNION ALL SELECT src_file, line_no, 'null_invoice_no' FROM timed WHERE InvoiceNo IS NULL
UNION ALL SELECT src_file, line_no, 'null_stock_code' FROM timed WHERE StockCode IS NULL
UNION ALL SELECT src_file, line_no, 'null_quantity' FROM timed WHERE Quantity IS NULL
