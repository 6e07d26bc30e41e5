WITH stacked AS (
    SELECT 1 AS b, 0 AS e, 0 AS a, * FROM invoice_lines_base
    UNION ALL SELECT 0, 1, 0, * FROM invoice_lines
    UNION ALL SELECT 0, 0, 1, * FROM invoice_lines_vpc
),
counted AS (SELECT * EXCLUDE (b, e, a), sum(b) AS b, sum(e) AS e, sum(a) AS a FROM stacked GROUP BY ALL)
SELECT
    line_id, sum(b)::BIGINT AS n_base, sum(e)::BIGINT AS n_expected, sum(a)::BIGINT AS n_actual,
    CASE WHEN bool_and(e = b) THEN 'unchanged' WHEN n_base = 0 THEN 'inserted' WHEN n_expected = 0 THEN 'deleted'
        ELSE 'updated' END AS change_expected,
    CASE WHEN bool_and(a = b) THEN 'unchanged' WHEN n_base = 0 THEN 'inserted' WHEN n_actual = 0 THEN 'deleted'
        ELSE 'updated' END AS change_actual,
    CASE WHEN bool_and(a = b) THEN 'expected' WHEN bool_and(e = b) THEN 'actual' WHEN bool_and(e = a) THEN 'both_alike'
        ELSE 'both_differently' END AS changed_by
FROM counted GROUP BY line_id HAVING NOT bool_and(e = b AND a = b)
