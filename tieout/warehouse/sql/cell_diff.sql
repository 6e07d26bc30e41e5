WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1)
SELECT line_id, 'invoice_no' AS column_name, e.invoice_no AS expected_text, a.invoice_no AS actual_text
FROM e JOIN a USING (line_id) WHERE e.invoice_no IS DISTINCT FROM a.invoice_no
UNION ALL BY NAME
SELECT line_id, 'sku' AS column_name, e.sku AS expected_text, a.sku AS actual_text
FROM e JOIN a USING (line_id) WHERE e.sku IS DISTINCT FROM a.sku
UNION ALL BY NAME
SELECT line_id, 'depot' AS column_name, e.depot AS expected_text, a.depot AS actual_text
FROM e JOIN a USING (line_id) WHERE e.depot IS DISTINCT FROM a.depot
UNION ALL BY NAME
SELECT line_id, 'currency' AS column_name, e.currency AS expected_text, a.currency AS actual_text
FROM e JOIN a USING (line_id) WHERE e.currency IS DISTINCT FROM a.currency
UNION ALL BY NAME
SELECT line_id, 'memo' AS column_name, e.memo AS expected_text, a.memo AS actual_text
FROM e JOIN a USING (line_id) WHERE e.memo IS DISTINCT FROM a.memo
UNION ALL BY NAME
SELECT line_id, 'account_id' AS column_name, e.account_id::DOUBLE AS expected_number, a.account_id::DOUBLE
    AS actual_number
FROM e JOIN a USING (line_id) WHERE e.account_id IS DISTINCT FROM a.account_id
UNION ALL BY NAME
SELECT line_id, 'quantity' AS column_name, e.quantity::DOUBLE AS expected_number, a.quantity::DOUBLE AS actual_number
FROM e JOIN a USING (line_id) WHERE e.quantity IS DISTINCT FROM a.quantity
UNION ALL BY NAME
SELECT line_id, 'unit_price' AS column_name, e.unit_price::DOUBLE AS expected_number, a.unit_price::DOUBLE
    AS actual_number
FROM e JOIN a USING (line_id) WHERE e.unit_price IS DISTINCT FROM a.unit_price
UNION ALL BY NAME
SELECT line_id, 'net_amount' AS column_name, e.net_amount::DOUBLE AS expected_number, a.net_amount::DOUBLE
    AS actual_number
FROM e JOIN a USING (line_id) WHERE e.net_amount IS DISTINCT FROM a.net_amount
UNION ALL BY NAME
SELECT line_id, 'booked_at' AS column_name, e.booked_at AS expected_time, a.booked_at AS actual_time
FROM e JOIN a USING (line_id) WHERE e.booked_at IS DISTINCT FROM a.booked_at
