WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY side, account_id
        ORDER BY net_amount
    ) AS pair_no
    FROM lines
),
e AS (FROM ranked WHERE side = 'expected'),
a AS (FROM ranked WHERE side = 'actual')
SELECT
    coalesce(e.account_id, a.account_id) AS account_id,
    count(*) FILTER (e.pair_no = a.pair_no AND e.net_amount IS NOT DISTINCT FROM a.net_amount) AS n_equal,
    count(*) FILTER (e.net_amount != a.net_amount AND abs(e.net_amount - a.net_amount) <= 0.01) AS n_within_tolerance,
    count(*) FILTER (e.pair_no = a.pair_no) - n_equal - n_within_tolerance AS n_mismatch,
    count(*) FILTER (a.side IS NULL) AS n_only_expected,
    count(*) FILTER (e.side IS NULL) AS n_only_actual
FROM e FULL JOIN a ON e.account_id IS NOT DISTINCT FROM a.account_id AND e.pair_no = a.pair_no
GROUP BY 1
