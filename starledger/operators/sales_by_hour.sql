-- Revenue, units and distinct invoices per hour of day, in hour order.
SELECT d.hour,
       CAST(SUM(CAST(f.total AS DECIMAL(28,10))) AS DOUBLE) AS total,
       CAST(SUM(f.quantity) AS BIGINT) AS number_of_product_sold,
       CAST(COUNT(DISTINCT f.invoice_id) AS BIGINT) AS number_of_invoice
FROM fact_invoices f JOIN dim_date d ON f.datetime_id = d.datetime_id
GROUP BY d.hour
ORDER BY d.hour
