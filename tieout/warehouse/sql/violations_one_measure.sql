WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
keyed AS (
    SELECT *, translate(trim(sku, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product
        FROM lines
)
SELECT
    e.invoice_no,
    e.line_id AS line_id_expected,
    e.net_amount AS net_amount_expected,
    a.line_id AS line_id_actual,
    a.net_amount AS net_amount_actual
FROM keyed e JOIN keyed a
    ON e.invoice_no = a.invoice_no
    AND e.product IS NOT DISTINCT FROM a.product
    AND e.booked_at::DATE IS NOT DISTINCT FROM a.booked_at::DATE
WHERE e.side = 'expected' AND a.side = 'actual' AND abs(e.net_amount - a.net_amount) > 0.01
