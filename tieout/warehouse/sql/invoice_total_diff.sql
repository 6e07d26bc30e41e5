WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
differing AS (
    SELECT invoice_no FROM lines GROUP BY invoice_no, line_id, quantity, net_amount
    HAVING count(*) FILTER (side = 'expected') != count(*) FILTER (side = 'actual')
)
SELECT
    invoice_no,
    count(*) FILTER (side = 'expected') AS n_expected,
    count(*) FILTER (side = 'actual') AS n_actual,
    coalesce(sum(net_amount) FILTER (side = 'expected'), 0) AS amount_expected,
    coalesce(sum(net_amount) FILTER (side = 'actual'), 0) AS amount_actual,
    CASE
        WHEN n_actual = 0 THEN 'missing'
        WHEN n_expected = 0 THEN 'unexpected'
        WHEN coalesce(sum(quantity) FILTER (side = 'expected'), 0) = coalesce(sum(quantity) FILTER (side = 'actual'), 0)
            AND abs(amount_expected - amount_actual) <= 0.01 THEN 'totals_agree'
        ELSE 'totals_differ'
    END AS status
FROM lines SEMI JOIN differing USING (invoice_no)
GROUP BY invoice_no
