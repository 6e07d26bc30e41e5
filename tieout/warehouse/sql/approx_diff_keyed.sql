WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY side, line_id
        ORDER BY invoice_no, sku, depot, currency, booked_at, memo, account_id, quantity, unit_price, net_amount
    ) AS pair_no
    FROM lines
),
e AS (FROM ranked WHERE side = 'expected'),
a AS (FROM ranked WHERE side = 'actual')
SELECT
    coalesce(e.line_id, a.line_id) AS line_id,
    coalesce(e.pair_no, a.pair_no) AS pair_no,
    CASE
        WHEN a.side IS NULL THEN 'only_expected'
        WHEN e.side IS NULL THEN 'only_actual'
        WHEN e.invoice_no IS NOT DISTINCT FROM a.invoice_no
            AND e.sku IS NOT DISTINCT FROM a.sku
            AND e.depot IS NOT DISTINCT FROM a.depot
            AND e.currency IS NOT DISTINCT FROM a.currency
            AND e.booked_at IS NOT DISTINCT FROM a.booked_at
            AND e.memo IS NOT DISTINCT FROM a.memo
            AND (e.account_id IS NOT DISTINCT FROM a.account_id
                OR abs(e.account_id::HUGEINT - a.account_id) <= 0.01) IS TRUE
            AND (e.quantity IS NOT DISTINCT FROM a.quantity OR abs(e.quantity::HUGEINT - a.quantity) <= 0.01) IS TRUE
            AND (e.unit_price IS NOT DISTINCT FROM a.unit_price
                OR abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE) IS TRUE
            AND (e.net_amount IS NOT DISTINCT FROM a.net_amount OR abs(e.net_amount - a.net_amount) <= 0.01) IS TRUE
            THEN 'within_tolerance'
        ELSE 'mismatch'
    END AS status,
    COLUMNS(e.* EXCLUDE (side, line_id, pair_no)) AS "\0_expected",
    COLUMNS(a.* EXCLUDE (side, line_id, pair_no)) AS "\0_actual"
FROM e FULL JOIN a ON e.line_id = a.line_id AND e.pair_no = a.pair_no
WHERE e.line_id IS DISTINCT FROM a.line_id
    OR e.invoice_no IS DISTINCT FROM a.invoice_no
    OR e.account_id IS DISTINCT FROM a.account_id
    OR e.sku IS DISTINCT FROM a.sku
    OR e.depot IS DISTINCT FROM a.depot
    OR e.currency IS DISTINCT FROM a.currency
    OR e.booked_at IS DISTINCT FROM a.booked_at
    OR e.quantity IS DISTINCT FROM a.quantity
    OR e.unit_price IS DISTINCT FROM a.unit_price
    OR e.net_amount IS DISTINCT FROM a.net_amount
    OR e.memo IS DISTINCT FROM a.memo
