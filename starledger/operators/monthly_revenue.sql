-- Revenue per calendar month in time order.
SELECT d.year, d.month,
       CAST(SUM(CAST(f.total AS DECIMAL(28,10))) AS DOUBLE) AS revenue
FROM fact_invoices f JOIN dim_date d ON f.datetime_id = d.datetime_id
GROUP BY d.year, d.month
ORDER BY d.year, d.month
