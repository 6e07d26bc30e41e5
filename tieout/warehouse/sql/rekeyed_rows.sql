WITH lonely AS (
    SELECT 'expected' AS side, * FROM invoice_lines ANTI JOIN invoice_lines_vpc USING (line_id)
    UNION
    SELECT 'actual', * FROM invoice_lines_vpc ANTI JOIN invoice_lines USING (line_id)
),
ranked AS (
    SELECT *, row_number() OVER (alike ORDER BY line_id) AS place, count(*) OVER alike AS n_alike
    FROM lonely
    WINDOW alike AS (
        PARTITION BY side, invoice_no, account_id, sku, depot, currency, booked_at, quantity, unit_price, net_amount,
            memo
    )
)
SELECT e.line_id AS old_line_id, a.line_id AS new_line_id, e.invoice_no, e.n_alike > 1 OR a.n_alike > 1 AS ambiguous
FROM ranked e JOIN ranked a
    ON e.place IS NOT DISTINCT FROM a.place
    AND e.invoice_no IS NOT DISTINCT FROM a.invoice_no
    AND e.account_id IS NOT DISTINCT FROM a.account_id
    AND e.sku IS NOT DISTINCT FROM a.sku
    AND e.depot IS NOT DISTINCT FROM a.depot
    AND e.currency IS NOT DISTINCT FROM a.currency
    AND e.booked_at IS NOT DISTINCT FROM a.booked_at
    AND e.quantity IS NOT DISTINCT FROM a.quantity
    AND e.unit_price IS NOT DISTINCT FROM a.unit_price
    AND e.net_amount IS NOT DISTINCT FROM a.net_amount
    AND e.memo IS NOT DISTINCT FROM a.memo
WHERE e.side = 'expected' AND a.side = 'actual'
