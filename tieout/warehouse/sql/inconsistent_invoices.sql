WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
used AS (
    SELECT DISTINCT * FROM (SELECT side, invoice_no, account_id::TEXT AS account_id, depot, currency FROM lines)
        UNPIVOT INCLUDE NULLS (code FOR column_name IN (account_id, depot, currency))
)
SELECT invoice_no, column_name FROM used GROUP BY ALL
HAVING count(*) FILTER (side = 'expected') = 1 AND count(*) FILTER (side = 'actual') > 1
