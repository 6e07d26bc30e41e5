WITH verdicts AS (
    FROM diff_reviews WHERE verdict IN ('benign', 'defect')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
differing AS (
    SELECT DISTINCT line_id, CASE
        WHEN line_id NOT IN (SELECT line_id FROM invoice_lines_vpc) THEN 'missing'
        WHEN line_id NOT IN (SELECT line_id FROM invoice_lines) THEN 'unexpected'
        ELSE 'changed' END AS kind
    FROM ((FROM invoice_lines EXCEPT ALL FROM invoice_lines_vpc)
        UNION ALL (FROM invoice_lines_vpc EXCEPT ALL FROM invoice_lines))
)
SELECT line_id, kind, if(verdict IS NULL, 'unreviewed', 'confirmed') AS review_state, review_id
FROM differing LEFT JOIN verdicts USING (line_id)
WHERE verdict IS DISTINCT FROM 'benign'
