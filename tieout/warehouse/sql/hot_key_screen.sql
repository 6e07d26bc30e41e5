WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc)
SELECT side, column_name, key_value, count(*) AS estimated_rows
FROM (SELECT side, account_id::TEXT AS account_id, sku, invoice_no FROM lines)
    UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (account_id, sku, invoice_no))
GROUP BY side, column_name, key_value
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY side, column_name)
