WITH deciding AS (
    FROM line_changes WHERE line_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC) = 1
),
applied AS (
    FROM invoice_lines_vpc ANTI JOIN deciding USING (line_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, committed_at) FROM deciding WHERE change_type = 'upsert'
),
surplus AS (
    SELECT 'expected' AS side, * FROM (FROM invoice_lines EXCEPT ALL FROM applied)
    UNION ALL
    SELECT 'actual', * FROM (FROM applied EXCEPT ALL FROM invoice_lines)
),
marked AS (
    SELECT side, booked_at FROM surplus
    UNION ALL SELECT 'present', booked_at FROM (FROM invoice_lines UNION ALL FROM applied)
    UNION ALL SELECT 'touched', booked_at FROM deciding WHERE change_type = 'upsert'
    UNION ALL SELECT 'touched', booked_at FROM invoice_lines_vpc SEMI JOIN deciding USING (line_id)
)
SELECT
    booked_at::DATE AS booked_day,
    count(*) FILTER (side = 'expected') AS n_missing,
    count(*) FILTER (side = 'actual') AS n_unexpected,
    bool_or(side = 'touched') AS rechecked
FROM marked GROUP BY booked_day HAVING bool_or(side = 'present')
