WITH reports AS (
    SELECT 'expected' AS side, * FROM invoice_lines LEFT JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'actual', * FROM invoice_lines_vpc LEFT JOIN accounts_vpc USING (account_id)
)
SELECT
    sector,
    currency,
    date_trunc('month', booked_at)::DATE AS month_start,
    count(*) FILTER (side = 'expected') AS n_expected,
    count(*) FILTER (side = 'actual') AS n_actual,
    coalesce(sum(net_amount) FILTER (side = 'expected'), 0) AS amount_expected,
    coalesce(sum(net_amount) FILTER (side = 'actual'), 0) AS amount_actual,
    n_expected = n_actual AND abs(amount_expected - amount_actual) <= 0.01 AS agrees
FROM reports GROUP BY sector, currency, month_start
