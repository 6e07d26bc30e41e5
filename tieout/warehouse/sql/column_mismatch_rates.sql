WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
cells(column_name, is_equal, was_null, is_null, is_close) AS (
    SELECT unnest([
        ('invoice_no', e.invoice_no IS NOT DISTINCT
            FROM a.invoice_no, e.invoice_no IS NULL, a.invoice_no IS NULL, false),
        ('account_id', e.account_id IS NOT DISTINCT FROM a.account_id, e.account_id IS NULL, a.account_id IS NULL,
            abs(e.account_id::HUGEINT - a.account_id) <= 0.01),
        ('sku', e.sku IS NOT DISTINCT FROM a.sku, e.sku IS NULL, a.sku IS NULL, false),
        ('depot', e.depot IS NOT DISTINCT FROM a.depot, e.depot IS NULL, a.depot IS NULL, false),
        ('currency', e.currency IS NOT DISTINCT FROM a.currency, e.currency IS NULL, a.currency IS NULL, false),
        ('booked_at', e.booked_at IS NOT DISTINCT FROM a.booked_at, e.booked_at IS NULL, a.booked_at IS NULL, false),
        ('quantity', e.quantity IS NOT DISTINCT FROM a.quantity, e.quantity IS NULL, a.quantity IS NULL,
            abs(e.quantity::HUGEINT - a.quantity) <= 0.01),
        ('unit_price', e.unit_price IS NOT DISTINCT FROM a.unit_price, e.unit_price IS NULL, a.unit_price IS NULL,
            abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE),
        ('net_amount', e.net_amount IS NOT DISTINCT FROM a.net_amount, e.net_amount IS NULL, a.net_amount IS NULL,
            abs(e.net_amount - a.net_amount) <= 0.01),
        ('memo', e.memo IS NOT DISTINCT FROM a.memo, e.memo IS NULL, a.memo IS NULL, false)
    ]::STRUCT(a TEXT, b BOOL, c BOOL, d BOOL, e BOOL)[], recursive := true)
    FROM e JOIN a USING (line_id)
)
SELECT
    column_name,
    count(*) FILTER (is_equal) AS n_equal,
    count(*) FILTER (is_null AND NOT was_null) AS n_nulled,
    count(*) FILTER (was_null AND NOT is_null) AS n_filled,
    count(*) FILTER (is_close AND NOT is_equal) AS n_within_tolerance,
    count(*) - n_equal - n_nulled - n_filled - n_within_tolerance AS n_changed,
    (n_nulled + n_filled + n_changed) / count(*) AS mismatch_rate
FROM cells GROUP BY column_name
