-- Units per customer beside the box-plot figures of all customers.
WITH u AS (
    SELECT customer_id, CAST(SUM(quantity) AS BIGINT) AS units FROM fact_invoices WHERE customer_id IS NOT NULL GROUP BY customer_id
), q AS (
    SELECT quantile_cont(CAST(units AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(units AS DOUBLE), 0.5) AS median,
           quantile_cont(CAST(units AS DOUBLE), 0.75) AS q3 FROM u
), s AS (
    SELECT CAST(MIN(units) AS DOUBLE) AS min, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median, ANY_VALUE(q3) AS q3,
           CAST(MAX(units) AS DOUBLE) AS max,
           CAST(MIN(units) FILTER (units >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS whisker_lo,
           CAST(MAX(units) FILTER (units <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS whisker_hi
    FROM u, q
)
SELECT customer_id, units, s.*, units > whisker_hi AS wholesale FROM u, s
