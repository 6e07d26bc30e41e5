WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
surplus AS (
    SELECT 'expected' AS side, * FROM (FROM invoice_lines EXCEPT ALL FROM invoice_lines_vpc)
    UNION ALL
    SELECT 'actual', * FROM (FROM invoice_lines_vpc EXCEPT ALL FROM invoice_lines)
),
unsound AS (
    SELECT line_id FROM surplus
    EXCEPT
    SELECT line_id FROM e JOIN a USING (line_id)
    WHERE e.invoice_no IS NOT DISTINCT FROM a.invoice_no
        AND e.account_id IS NOT DISTINCT FROM a.account_id
        AND e.sku IS NOT DISTINCT FROM a.sku
        AND e.depot IS NOT DISTINCT FROM a.depot
        AND e.currency IS NOT DISTINCT FROM a.currency
        AND e.booked_at IS NOT DISTINCT FROM a.booked_at
        AND (e.quantity IS NOT DISTINCT FROM a.quantity OR abs(e.quantity::HUGEINT - a.quantity) <= 0.01) IS TRUE
        AND (e.unit_price IS NOT DISTINCT FROM a.unit_price OR abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE) IS TRUE
        AND (e.net_amount IS NOT DISTINCT FROM a.net_amount OR abs(e.net_amount - a.net_amount) <= 0.01) IS TRUE
        AND e.memo IS NOT DISTINCT FROM a.memo
)
SELECT if(line_id IN (SELECT line_id FROM invoice_lines_vpc), 'replace', 'insert') AS action, *
FROM invoice_lines SEMI JOIN unsound USING (line_id)
UNION ALL BY NAME
SELECT 'delete' AS action, line_id FROM unsound ANTI JOIN invoice_lines USING (line_id)
