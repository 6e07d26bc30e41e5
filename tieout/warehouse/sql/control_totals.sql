WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc)
SELECT
    currency,
    grain,
    CASE grain WHEN 'day' THEN booked_at::DATE WHEN 'month' THEN date_trunc('month', booked_at)::DATE
        END AS period_start,
    count(*) FILTER (side = 'expected') AS n_expected,
    count(*) FILTER (side = 'actual') AS n_actual,
    coalesce(sum(net_amount) FILTER (side = 'expected'), 0) AS amount_expected,
    coalesce(sum(net_amount) FILTER (side = 'actual'), 0) AS amount_actual,
    n_expected = n_actual AND abs(amount_expected - amount_actual) <= 0.01 AS agrees
FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain FROM lines)
GROUP BY currency, grain, period_start
