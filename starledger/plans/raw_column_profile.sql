-- Type, rows and missing values per column of the feed.
SELECT 'InvoiceNo' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("InvoiceNo") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("InvoiceNo") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'StockCode' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("StockCode") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("StockCode") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'Description' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("Description") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("Description") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'Quantity' AS column_name, 'int' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("Quantity") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("Quantity") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'InvoiceDate' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("InvoiceDate") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("InvoiceDate") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'UnitPrice' AS column_name, 'double' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("UnitPrice") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("UnitPrice") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'CustomerID' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("CustomerID") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("CustomerID") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'Country' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("Country") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("Country") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'src_file' AS column_name, 'string' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("src_file") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("src_file") AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'line_no' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT("line_no") AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT("line_no") AS BIGINT) AS nulls FROM invoice_lines
