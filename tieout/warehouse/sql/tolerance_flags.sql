SELECT
    e.*,
    abs(e.quantity::HUGEINT - a.quantity) <= 0.01 AS quantity_equal,
    abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE AS unit_price_equal,
    abs(e.net_amount - a.net_amount) <= 0.01 AS net_amount_equal
FROM invoice_lines e FULL JOIN invoice_lines_vpc a ON e.invoice_no = a.invoice_no AND e.sku IS NOT DISTINCT FROM a.sku
