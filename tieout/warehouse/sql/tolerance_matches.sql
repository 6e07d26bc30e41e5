SELECT e.*
FROM invoice_lines e JOIN invoice_lines_vpc a ON e.line_id = a.line_id
WHERE abs(e.quantity::HUGEINT - a.quantity) <= 0.01
    AND abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE
    AND abs(e.net_amount - a.net_amount) <= 0.01
