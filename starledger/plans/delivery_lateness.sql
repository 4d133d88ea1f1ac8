-- Per delivered file: lines, dated lines and lines invoiced a day or more before its delivery day.
WITH lines AS (
    SELECT DISTINCT src_file, line_no, InvoiceDate FROM invoice_lines
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ts,
           make_date(CAST(regexp_extract(src_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) AS INTEGER),
                     CAST(regexp_extract(src_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) AS INTEGER),
                     CAST(regexp_extract(src_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3) AS INTEGER)) AS d
    FROM lines
), gaps AS (
    SELECT *, date_diff('day', CAST(ts AS DATE), d) AS gap FROM timed
)
SELECT src_file, any_value(d) AS delivery_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(ts) AS BIGINT) AS dated_lines,
       CAST(COUNT(*) FILTER (WHERE gap >= 1) AS BIGINT) AS late_lines,
       CAST(MAX(gap) FILTER (WHERE gap >= 1) AS INTEGER) AS max_days_late
FROM gaps GROUP BY src_file
