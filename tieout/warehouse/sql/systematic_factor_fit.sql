WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
amounts AS (
    SELECT e.currency, date_trunc('month', e.booked_at)::DATE AS month_start, e.net_amount::DOUBLE
        AS x, a.net_amount::DOUBLE AS y
    FROM e JOIN a USING (line_id)
    WHERE e.net_amount != 0 AND a.net_amount != 0 AND abs(e.net_amount - a.net_amount) > 0.01
),
fitted AS (SELECT *, quantile_disc(y / x, 0.5) OVER (PARTITION BY currency, month_start) AS factor FROM amounts)
SELECT currency, month_start, count(*) AS n_lines, factor, count(*) FILTER (abs(y - factor * x) <= 0.01::DOUBLE)
    AS n_explained
FROM fitted GROUP BY ALL
