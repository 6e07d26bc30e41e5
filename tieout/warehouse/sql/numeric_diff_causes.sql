WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
amounts AS (
    SELECT line_id, e.net_amount::DECIMAL(30, 4) AS x, a.net_amount::DECIMAL(30, 4) AS y FROM e JOIN a USING (line_id)
)
SELECT line_id, x::DECIMAL(18, 4) AS net_amount_expected, y::DECIMAL(18, 4) AS net_amount_actual, CASE
    WHEN y IS NULL THEN 'nulled'
    WHEN x IS NULL AND y = 0 THEN 'null_to_zero'
    WHEN x IS NULL THEN 'filled'
    WHEN y = round(x, 2) THEN 'rounded'
    WHEN y = -x THEN 'sign_flip'
    WHEN y IN (x * 10, x * 100, x * 1000) OR x IN (y * 10, y * 100, y * 1000) THEN 'scaled'
    WHEN abs(x - y) <= 0.01 THEN 'within_tolerance'
    ELSE 'other' END AS cause
FROM amounts WHERE x IS DISTINCT FROM y
