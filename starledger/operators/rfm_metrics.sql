-- Recency, frequency and monetary value per customer.
WITH dated AS (
    SELECT f.*, d.datetime FROM fact_invoices f JOIN dim_date d ON f.datetime_id = d.datetime_id
), anchor AS (SELECT MAX(datetime) AS a FROM dated)
SELECT x.customer_id,
       MAX(x.datetime) AS last_purchase_date,
       CAST(date_sub('day', MAX(x.datetime), (SELECT a FROM anchor)) AS BIGINT) AS recency,
       CAST(COUNT(DISTINCT x.invoice_id) AS BIGINT) AS frequency,
       CAST(SUM(CAST(x.total AS DECIMAL(28,10))) AS DOUBLE) AS monetary
FROM dated x JOIN dim_customer c ON x.customer_id = c.customer_id
GROUP BY x.customer_id
