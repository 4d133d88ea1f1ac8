-- Exact box-plot summary of fact prices and quantities.
WITH v AS (
    SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS x FROM fact_invoices WHERE price IS NOT NULL
    UNION ALL SELECT 'quantity', CAST(quantity AS DOUBLE) FROM fact_invoices WHERE quantity IS NOT NULL
), q AS (
    SELECT column_name, MIN(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, MAX(x) AS max
    FROM v GROUP BY column_name
), f AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.column_name, f.min, f.q1, f.median, f.q3, f.max,
       MIN(x) FILTER (WHERE x >= lo) AS whisker_lo,
       MAX(x) FILTER (WHERE x <= hi) AS whisker_hi,
       CAST(COUNT(*) FILTER (WHERE x < lo OR x > hi) AS BIGINT) AS outliers
FROM f JOIN v USING (column_name)
GROUP BY ALL
