WITH surplus AS (
    SELECT 'expected' AS side, * FROM (FROM invoice_lines EXCEPT ALL FROM invoice_lines_vpc)
    UNION ALL
    SELECT 'actual', * FROM (FROM invoice_lines_vpc EXCEPT ALL FROM invoice_lines)
)
SELECT side, (row_number() OVER by_all_columns)::INT AS sample_no, * EXCLUDE (side)
FROM surplus
WINDOW by_all_columns AS (
    PARTITION BY side
    ORDER BY line_id, invoice_no, account_id, sku, depot, currency, booked_at, quantity, unit_price, net_amount, memo
)
QUALIFY sample_no <= 10
