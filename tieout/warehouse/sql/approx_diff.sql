WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY side, invoice_no, sku, depot, currency, booked_at, memo
        ORDER BY line_id, account_id, quantity, unit_price, net_amount
    ) AS pair_no
    FROM lines
),
e AS (FROM ranked WHERE side = 'expected'),
a AS (FROM ranked WHERE side = 'actual')
SELECT
    CASE
        WHEN a.side IS NULL THEN 'only_expected'
        WHEN e.side IS NULL THEN 'only_actual'
        WHEN e.line_id IS NOT DISTINCT FROM a.line_id
            AND e.account_id IS NOT DISTINCT FROM a.account_id
            AND e.quantity IS NOT DISTINCT FROM a.quantity
            AND e.unit_price IS NOT DISTINCT FROM a.unit_price
            AND e.net_amount IS NOT DISTINCT FROM a.net_amount THEN 'equal'
        WHEN (e.line_id IS NOT DISTINCT FROM a.line_id OR abs(e.line_id::HUGEINT - a.line_id) <= 0.01) IS TRUE
            AND (e.account_id IS NOT DISTINCT FROM a.account_id
                OR abs(e.account_id::HUGEINT - a.account_id) <= 0.01) IS TRUE
            AND (e.quantity IS NOT DISTINCT FROM a.quantity OR abs(e.quantity::HUGEINT - a.quantity) <= 0.01) IS TRUE
            AND (e.unit_price IS NOT DISTINCT FROM a.unit_price
                OR abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE) IS TRUE
            AND (e.net_amount IS NOT DISTINCT FROM a.net_amount OR abs(e.net_amount - a.net_amount) <= 0.01) IS TRUE
            THEN 'within_tolerance'
        ELSE 'mismatch'
    END AS status,
    COLUMNS(e.* EXCLUDE (side, pair_no)) AS "\0_expected",
    COLUMNS(a.* EXCLUDE (side, pair_no)) AS "\0_actual",
    e.pair_no IS NOT DISTINCT FROM a.pair_no
        AND (e.line_id IS NOT DISTINCT FROM a.line_id OR abs(e.line_id::HUGEINT - a.line_id) <= 0.01) IS TRUE
            AS line_id_equal,
    e.pair_no IS NOT DISTINCT FROM a.pair_no
        AND (e.account_id IS NOT DISTINCT FROM a.account_id
            OR abs(e.account_id::HUGEINT - a.account_id) <= 0.01) IS TRUE AS account_id_equal,
    e.pair_no IS NOT DISTINCT FROM a.pair_no
        AND (e.quantity IS NOT DISTINCT FROM a.quantity OR abs(e.quantity::HUGEINT - a.quantity) <= 0.01) IS TRUE
            AS quantity_equal,
    e.pair_no IS NOT DISTINCT FROM a.pair_no
        AND (e.unit_price IS NOT DISTINCT FROM a.unit_price OR abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE) IS TRUE
            AS unit_price_equal,
    e.pair_no IS NOT DISTINCT FROM a.pair_no
        AND (e.net_amount IS NOT DISTINCT FROM a.net_amount OR abs(e.net_amount - a.net_amount) <= 0.01) IS TRUE
            AS net_amount_equal
FROM e FULL JOIN a
    ON e.invoice_no IS NOT DISTINCT FROM a.invoice_no
    AND e.sku IS NOT DISTINCT FROM a.sku
    AND e.depot IS NOT DISTINCT FROM a.depot
    AND e.currency IS NOT DISTINCT FROM a.currency
    AND e.booked_at IS NOT DISTINCT FROM a.booked_at
    AND e.memo IS NOT DISTINCT FROM a.memo
    AND e.pair_no IS NOT DISTINCT FROM a.pair_no
