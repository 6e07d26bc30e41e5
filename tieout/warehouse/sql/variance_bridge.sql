WITH stacked AS (
    SELECT currency, line_id, 1 AS e, 0 AS a, -net_amount AS amount FROM invoice_lines
    UNION ALL SELECT currency, line_id, 0, 1, net_amount FROM invoice_lines_vpc
),
totals AS (SELECT currency, line_id, sum(e) AS e, sum(a) AS a, coalesce(sum(amount), 0) AS gap FROM stacked GROUP BY ALL),
gaps AS (
    SELECT currency, gap, CASE
        WHEN sum(a) OVER line = 0 THEN 'missing'
        WHEN sum(e) OVER line = 0 THEN 'unexpected'
        WHEN a < e AND bool_or(a > e) OVER line THEN 'moved_out'
        WHEN a > e AND bool_or(a < e) OVER line THEN 'moved_in'
        WHEN a < e THEN 'fewer_rows'
        WHEN a > e THEN 'more_rows'
        WHEN abs(gap) <= 0.01 THEN 'within_tolerance'
        ELSE 'changed' END AS cause
    FROM totals WINDOW line AS (PARTITION BY line_id)
)
SELECT currency, cause, count(*) AS n_keys, sum(gap) AS effect FROM gaps WHERE gap != 0 GROUP BY ALL
