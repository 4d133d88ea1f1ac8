-- Fact rows whose price or quantity lies outside the box-plot whiskers.
WITH v AS (
    SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS x FROM fact_invoices WHERE price IS NOT NULL
    UNION ALL SELECT 'quantity', CAST(quantity AS DOUBLE) FROM fact_invoices WHERE quantity IS NOT NULL
), q AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name
), w AS (
    SELECT q.column_name,
           MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS wlo,
           MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whi
    FROM q JOIN v USING (column_name) GROUP BY q.column_name
), flagged AS (
    SELECT f.invoice_key, f.price, f.quantity,
           COALESCE(f.price < p.wlo OR f.price > p.whi, false) AS price_outlier,
           COALESCE(f.quantity < n.wlo OR f.quantity > n.whi, false) AS quantity_outlier
    FROM fact_invoices f, (SELECT * FROM w WHERE column_name = 'price') p, (SELECT * FROM w WHERE column_name = 'quantity') n
)
SELECT * FROM flagged WHERE price_outlier OR quantity_outlier
