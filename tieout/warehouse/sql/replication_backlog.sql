WITH deciding AS (
    FROM line_changes WHERE line_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC) = 1
),
upserts AS (SELECT * EXCLUDE (change_id, change_type, committed_at) FROM deciding WHERE change_type = 'upsert'),
wanted AS (SELECT line_id, list(line) AS held FROM upserts line GROUP BY line_id),
e AS (SELECT line_id, list(line) AS held FROM invoice_lines line GROUP BY line_id),
a AS (SELECT line_id, list(line) AS held FROM invoice_lines_vpc line GROUP BY line_id)
SELECT line_id, change_id, change_type, CASE
    WHEN e.held IS NOT DISTINCT FROM wanted.held AND a.held IS NOT DISTINCT FROM wanted.held THEN 'applied'
    WHEN e.held IS NOT DISTINCT FROM wanted.held THEN 'pending'
    WHEN a.held IS NOT DISTINCT FROM wanted.held THEN 'early'
    ELSE 'ahead' END AS state
FROM deciding LEFT JOIN wanted USING (line_id) LEFT JOIN e USING (line_id) LEFT JOIN a USING (line_id)
