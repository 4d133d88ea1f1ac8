-- The first five customers scored 555.
WITH dated AS (
    SELECT f.*, d.datetime FROM fact_invoices f JOIN dim_date d ON f.datetime_id = d.datetime_id
), anchor AS (SELECT MAX(datetime) AS a FROM dated),
metrics AS (
    SELECT x.customer_id,
           CAST(date_sub('day', MAX(x.datetime), (SELECT a FROM anchor)) AS BIGINT) AS recency,
           CAST(COUNT(DISTINCT x.invoice_id) AS BIGINT) AS frequency,
           CAST(SUM(CAST(x.total AS DECIMAL(28,10))) AS DOUBLE) AS monetary
    FROM dated x JOIN dim_customer c ON x.customer_id = c.customer_id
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
)
SELECT * FROM scores WHERE rfm_score = '555' ORDER BY customer_id LIMIT 5
