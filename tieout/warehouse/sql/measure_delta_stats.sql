WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
deltas AS (
    SELECT
        e.currency,
        (a.quantity::HUGEINT - e.quantity)::DOUBLE AS quantity,
        if(isfinite(e.unit_price) AND isfinite(a.unit_price), a.unit_price - e.unit_price, NULL) AS unit_price,
        (a.net_amount - e.net_amount)::DOUBLE AS net_amount
    FROM e JOIN a USING (line_id)
)
SELECT
    measure,
    currency,
    count(*) AS n_changed,
    count(*) FILTER (delta > 0) AS n_higher,
    min(delta) AS min_delta,
    max(delta) AS max_delta,
    list_sort(list(abs(delta)))[ceil(count(*) * 0.5)::BIGINT] AS median_abs_delta,
    list_sort(list(abs(delta)))[ceil(count(*) * 0.99)::BIGINT] AS p99_abs_delta,
    avg(abs(delta)) AS mean_abs_delta
FROM deltas UNPIVOT (delta FOR measure IN (quantity, unit_price, net_amount))
WHERE delta != 0
GROUP BY measure, currency
