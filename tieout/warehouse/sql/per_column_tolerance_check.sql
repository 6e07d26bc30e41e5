WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1)
SELECT
    line_id,
    e.quantity IS NOT DISTINCT FROM a.quantity AS quantity_equal,
    (e.unit_price IS NOT DISTINCT FROM a.unit_price OR isfinite(e.unit_price) AND isfinite(a.unit_price)
        AND abs(e.unit_price - a.unit_price) <= 1e-6 * abs(e.unit_price)) IS TRUE AS unit_price_equal,
    (e.net_amount IS NOT DISTINCT FROM a.net_amount OR abs(e.net_amount - a.net_amount) <= 0.01) IS TRUE
        AS net_amount_equal,
    (e.booked_at IS NOT DISTINCT FROM a.booked_at
        OR abs(epoch_us(e.booked_at) - epoch_us(a.booked_at)) <= 1000) IS TRUE AS booked_at_equal
FROM e JOIN a USING (line_id)
WHERE NOT (quantity_equal AND unit_price_equal AND net_amount_equal AND booked_at_equal)
