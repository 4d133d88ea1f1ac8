-- Product pairs per invoice.
WITH held AS (SELECT DISTINCT invoice_id, product_id FROM fact_invoices),
n AS (SELECT product_id, COUNT(*) AS c FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS invoices
    FROM held a JOIN held b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, invoices, invoices / na.c AS confidence_ab, invoices / nb.c AS confidence_ba,
       CAST(invoices AS DOUBLE) * (SELECT COUNT(DISTINCT invoice_id) FROM fact_invoices) / (CAST(na.c AS DOUBLE) * nb.c) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
