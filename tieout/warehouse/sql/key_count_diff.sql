WITH e AS (SELECT line_id, count(*) AS n, count(DISTINCT line) AS n_distinct FROM invoice_lines line GROUP BY line_id),
a AS (SELECT line_id, count(*) AS n, count(DISTINCT line) AS n_distinct FROM invoice_lines_vpc line GROUP BY line_id)
SELECT
    line_id,
    coalesce(e.n, 0) AS n_expected,
    coalesce(a.n, 0) AS n_actual,
    coalesce(e.n_distinct, 0) AS n_distinct_expected,
    coalesce(a.n_distinct, 0) AS n_distinct_actual,
    CASE
        WHEN a.n IS NULL THEN 'missing'
        WHEN e.n IS NULL THEN 'unexpected'
        WHEN a.n < e.n THEN 'fewer'
        WHEN line_id IN (SELECT line_id FROM (FROM invoice_lines_vpc EXCEPT FROM invoice_lines)) THEN 'conflicting'
        ELSE 'replayed'
    END AS kind
FROM e FULL JOIN a USING (line_id)
WHERE e.n IS DISTINCT FROM a.n
