-- Customers and revenue by month of first purchase and months since then.
WITH bought AS (
    SELECT f.customer_id, f.total, year(d.datetime) * 12 + month(d.datetime) - 1 AS m
    FROM fact_invoices f JOIN dim_date d USING (datetime_id)
    WHERE f.customer_id IS NOT NULL
), cohorts AS (SELECT customer_id, MIN(m) AS c FROM bought GROUP BY customer_id),
sizes AS (SELECT c, COUNT(*) AS n FROM cohorts GROUP BY c)
SELECT CAST(c // 12 AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, COUNT(DISTINCT customer_id) AS customers, MAX(n) AS cohort_size,
       100.0 * COUNT(DISTINCT customer_id) / MAX(n) AS pct,
       CAST(SUM(CAST(total AS DECIMAL(28,10))) AS DOUBLE) AS revenue
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (c)
GROUP BY c, m
