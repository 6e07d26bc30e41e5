WITH surplus AS (
    SELECT 'expected' AS side, * FROM (FROM invoice_lines EXCEPT ALL FROM invoice_lines_vpc)
    UNION ALL
    SELECT 'actual', * FROM (FROM invoice_lines_vpc EXCEPT ALL FROM invoice_lines)
)
SELECT * EXCLUDE (side), side, count(*) AS n_rows FROM surplus GROUP BY ALL
