WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1)
SELECT
    e.currency,
    e.booked_at::DATE AS period_expected,
    a.booked_at::DATE AS period_actual,
    count(*) AS n_lines,
    coalesce(sum(e.net_amount), 0) AS net_amount
FROM e JOIN a USING (line_id)
WHERE period_expected IS DISTINCT FROM period_actual
GROUP BY ALL
