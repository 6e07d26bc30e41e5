WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
judged AS (
    SELECT
        threshold,
        (e.quantity IS NOT DISTINCT FROM a.quantity OR abs(e.quantity::HUGEINT - a.quantity) <= threshold) IS TRUE
            AS quantity,
        (e.unit_price IS NOT DISTINCT FROM a.unit_price
            OR abs(e.unit_price - a.unit_price) <= threshold::DOUBLE) IS TRUE AS unit_price,
        (e.net_amount IS NOT DISTINCT FROM a.net_amount OR abs(e.net_amount - a.net_amount) <= threshold) IS TRUE
            AS net_amount
    FROM e JOIN a USING (line_id), unnest([0, 0.0001, 0.001, 0.01, 0.1, 1, 10, 100]::DECIMAL(7, 4)[]) AS t(threshold)
)
SELECT measure, threshold, count(*) AS n_pairs, count(*) FILTER (NOT passes) AS n_failing
FROM (SELECT *, quantity AND unit_price AND net_amount AS "any" FROM judged)
    UNPIVOT (passes FOR measure IN (quantity, unit_price, net_amount, "any"))
GROUP BY ALL
