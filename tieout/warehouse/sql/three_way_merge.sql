WITH stacked AS (
    SELECT 1 AS b, 0 AS e, 0 AS a, * FROM invoice_lines_base
    UNION ALL SELECT 0, 1, 0, * FROM invoice_lines
    UNION ALL SELECT 0, 0, 1, * FROM invoice_lines_vpc
),
counted AS (SELECT * EXCLUDE (b, e, a), sum(b) AS b, sum(e) AS e, sum(a) AS a FROM stacked GROUP BY ALL),
variety AS (SELECT line_id, count(DISTINCT [COLUMNS(* EXCLUDE (line_id, b, e, a))]) FROM counted GROUP BY line_id),
clashing AS (SELECT line_id FROM variety WHERE greatest(*COLUMNS(* EXCLUDE (line_id))) > 2),
outcomes AS (
    SELECT line_id, CASE
        WHEN bool_and(e = a) THEN 'agreed'
        WHEN bool_and(a = b) THEN 'from_expected'
        WHEN bool_and(e = b) THEN 'from_actual'
        WHEN sum(b) = 1 AND sum(e) = 1 AND sum(a) = 1 AND line_id NOT IN (FROM clashing) THEN 'combined'
        ELSE 'conflict' END AS outcome
    FROM counted GROUP BY line_id
)
SELECT * FROM invoice_lines JOIN outcomes USING (line_id) WHERE outcome IN ('agreed', 'from_expected', 'conflict')
UNION ALL SELECT * FROM invoice_lines_vpc JOIN outcomes USING (line_id) WHERE outcome = 'from_actual'
UNION ALL SELECT
    line_id,
    if(e.invoice_no IS DISTINCT FROM b.invoice_no, e.invoice_no, a.invoice_no),
    if(e.account_id IS DISTINCT FROM b.account_id, e.account_id, a.account_id),
    if(e.sku IS DISTINCT FROM b.sku, e.sku, a.sku),
    if(e.depot IS DISTINCT FROM b.depot, e.depot, a.depot),
    if(e.currency IS DISTINCT FROM b.currency, e.currency, a.currency),
    if(e.booked_at IS DISTINCT FROM b.booked_at, e.booked_at, a.booked_at),
    if(e.quantity IS DISTINCT FROM b.quantity, e.quantity, a.quantity),
    if(e.unit_price IS DISTINCT FROM b.unit_price, e.unit_price, a.unit_price),
    if(e.net_amount IS DISTINCT FROM b.net_amount, e.net_amount, a.net_amount),
    if(e.memo IS DISTINCT FROM b.memo, e.memo, a.memo),
    outcome
FROM outcomes JOIN invoice_lines_base b USING (line_id) JOIN invoice_lines e USING (line_id)
    JOIN invoice_lines_vpc a USING (line_id)
WHERE outcome = 'combined'
