WITH entries AS (
    SELECT 'expected' AS side, invoice_no, net_amount AS amount FROM invoice_lines
    UNION ALL SELECT 'expected', invoice_no, -amount FROM payments WHERE trim(invoice_no) != ''
    UNION ALL SELECT 'actual', invoice_no, net_amount FROM invoice_lines_vpc
    UNION ALL SELECT 'actual', invoice_ref, -amount FROM payments_vpc WHERE trim(invoice_ref) != ''
)
SELECT
    invoice_no,
    coalesce(sum(amount) FILTER (side = 'expected'), 0) AS balance_expected,
    coalesce(sum(amount) FILTER (side = 'actual'), 0) AS balance_actual,
    CASE
        WHEN abs(balance_expected) <= 0.01 AND abs(balance_actual) > 0.01 THEN 'reopened'
        WHEN abs(balance_actual) <= 0.01 AND abs(balance_expected) > 0.01 THEN 'closed'
        ELSE 'shifted'
    END AS kind
FROM entries GROUP BY invoice_no HAVING abs(balance_expected - balance_actual) > 0.01
