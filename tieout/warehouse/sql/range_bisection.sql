WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
surplus AS (
    SELECT 'expected' AS side, * FROM (FROM invoice_lines EXCEPT ALL FROM invoice_lines_vpc)
    UNION ALL
    SELECT 'actual', * FROM (FROM invoice_lines_vpc EXCEPT ALL FROM invoice_lines)
)
SELECT
    width,
    line_id & -width AS range_start,
    count(*) FILTER (side = 'expected') AS n_expected,
    count(*) FILTER (side = 'actual') AS n_actual
FROM (SELECT *, unnest([1048576, 65536, 4096, 256, 16]::BIGINT[]) AS width FROM lines)
GROUP BY width, range_start
HAVING bool_or(line_id IN (SELECT line_id FROM surplus))
