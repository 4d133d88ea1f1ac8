-- Mean and count of recency, frequency and monetary value per segment.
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
SELECT rfm_segment, AVG(recency) AS recency_mean, CAST(COUNT(recency) AS BIGINT) AS recency_count, AVG(frequency) AS frequency_mean, CAST(COUNT(frequency) AS BIGINT) AS frequency_count, AVG(monetary) AS monetary_mean, CAST(COUNT(monetary) AS BIGINT) AS monetary_count FROM segments GROUP BY rfm_segment
