WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
gaps AS (
    SELECT
        currency,
        account_id,
        coalesce(sum(net_amount) FILTER (side = 'expected'), 0) AS amount_expected,
        coalesce(sum(net_amount) FILTER (side = 'actual'), 0) AS amount_actual,
        amount_actual - amount_expected AS gap
    FROM lines WHERE currency IS NOT NULL AND account_id IS NOT NULL
    GROUP BY currency, account_id
)
SELECT
    currency,
    (row_number() OVER (PARTITION BY currency ORDER BY abs(gap) DESC, account_id))::INT AS place,
    account_id, account_name, amount_expected, amount_actual, gap
FROM gaps LEFT JOIN accounts USING (account_id)
WHERE abs(gap) > 0.01
QUALIFY place <= 10
