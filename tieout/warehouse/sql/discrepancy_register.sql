WITH deciding AS (
    FROM line_changes WHERE line_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC) = 1
),
applied AS (
    FROM invoice_lines_vpc ANTI JOIN deciding USING (line_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, committed_at) FROM deciding WHERE change_type = 'upsert'
),
first_run AS (
    SELECT DISTINCT line_id, CASE
        WHEN line_id NOT IN (SELECT line_id FROM invoice_lines_vpc) THEN 'missing'
        WHEN line_id NOT IN (SELECT line_id FROM invoice_lines) THEN 'unexpected'
        ELSE 'changed' END AS kind
    FROM ((FROM invoice_lines EXCEPT ALL FROM invoice_lines_vpc)
        UNION ALL (FROM invoice_lines_vpc EXCEPT ALL FROM invoice_lines))
),
second_run AS (
    SELECT DISTINCT line_id, CASE
        WHEN line_id NOT IN (SELECT line_id FROM applied) THEN 'missing'
        WHEN line_id NOT IN (SELECT line_id FROM invoice_lines) THEN 'unexpected'
        ELSE 'changed' END AS kind
    FROM ((FROM invoice_lines EXCEPT ALL FROM applied) UNION ALL (FROM applied EXCEPT ALL FROM invoice_lines))
)
SELECT
    line_id,
    coalesce(first_run.kind, 'fine') AS first_kind,
    coalesce(second_run.kind, 'fine') AS second_kind,
    CASE WHEN first_kind = 'fine' THEN 'new' WHEN second_kind = 'fine' THEN 'resolved' ELSE 'open' END AS state
FROM first_run FULL JOIN second_run USING (line_id)
