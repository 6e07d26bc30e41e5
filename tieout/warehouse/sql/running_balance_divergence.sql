WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
days AS (
    SELECT DISTINCT
        account_id,
        currency,
        booked_at::DATE AS booked_day,
        sum(if(side = 'actual', net_amount, -net_amount))
            OVER (PARTITION BY account_id, currency ORDER BY booked_at::DATE) AS gap
    FROM lines WHERE account_id IS NOT NULL AND booked_at IS NOT NULL AND net_amount IS NOT NULL
)
SELECT
    account_id,
    currency,
    min(booked_day) FILTER (abs(gap) > 0.01) AS first_off_day,
    count(*) FILTER (abs(gap) > 0.01) AS n_off_days,
    max(abs(gap)) AS largest_gap,
    last(gap ORDER BY booked_day) AS final_gap,
    abs(final_gap) <= 0.01 AS recovered
FROM days GROUP BY account_id, currency HAVING n_off_days > 0
