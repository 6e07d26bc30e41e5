WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1)
SELECT
    concat_ws(
        ',',
        if(e.invoice_no IS DISTINCT FROM a.invoice_no, 'invoice_no', NULL),
        if(e.account_id IS DISTINCT FROM a.account_id, 'account_id', NULL),
        if(e.sku IS DISTINCT FROM a.sku, 'sku', NULL),
        if(e.depot IS DISTINCT FROM a.depot, 'depot', NULL),
        if(e.currency IS DISTINCT FROM a.currency, 'currency', NULL),
        if(e.booked_at IS DISTINCT FROM a.booked_at, 'booked_at', NULL),
        if(e.quantity IS DISTINCT FROM a.quantity, 'quantity', NULL),
        if(e.unit_price IS DISTINCT FROM a.unit_price, 'unit_price', NULL),
        if(e.net_amount IS DISTINCT FROM a.net_amount, 'net_amount', NULL),
        if(e.memo IS DISTINCT FROM a.memo, 'memo', NULL)
    ) AS pattern,
    count(*) AS n_lines,
    min(line_id) AS example_line_id,
    min(e.booked_at) AS first_booked_at,
    max(e.booked_at) AS last_booked_at
FROM e JOIN a USING (line_id)
WHERE pattern != ''
GROUP BY pattern
