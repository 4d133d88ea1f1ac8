-- Units per month labelled year-month without zero padding.
SELECT CAST(d.year AS VARCHAR) || '-' || CAST(d.month AS VARCHAR) AS year_month,
       CAST(SUM(f.quantity) AS BIGINT) AS sum_quantity_product_sold
FROM fact_invoices f JOIN dim_date d ON f.datetime_id = d.datetime_id
GROUP BY d.year, d.month
ORDER BY d.year, d.month
