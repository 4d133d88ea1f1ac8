-- Units per weekday, Monday first.
SELECT d.day_name, CAST(SUM(f.quantity) AS BIGINT) AS sum_quantity_product_sold
FROM fact_invoices f JOIN dim_date d ON f.datetime_id = d.datetime_id
GROUP BY d.day_name
ORDER BY list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], d.day_name)
