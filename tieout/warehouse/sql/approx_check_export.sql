SELECT
    e.*,
    abs(e.line_id::HUGEINT - a.line_id) <= 0.01 AS line_id_equal,
    abs(e.account_id::HUGEINT - a.account_id) <= 0.01 AS account_id_equal,
    abs(e.quantity::HUGEINT - a.quantity) <= 0.01 AS quantity_equal,
    abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE AS unit_price_equal,
    abs(e.net_amount - a.net_amount) <= 0.01 AS net_amount_equal
FROM invoice_lines e JOIN invoice_lines_vpc a
    ON e.invoice_no IS NOT DISTINCT FROM a.invoice_no
    AND e.sku IS NOT DISTINCT FROM a.sku
    AND e.depot IS NOT DISTINCT FROM a.depot
    AND e.currency IS NOT DISTINCT FROM a.currency
    AND e.booked_at IS NOT DISTINCT FROM a.booked_at
    AND e.memo IS NOT DISTINCT FROM a.memo
WHERE NOT (line_id_equal AND account_id_equal AND quantity_equal AND unit_price_equal AND net_amount_equal)
