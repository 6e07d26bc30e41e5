WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
texts AS (
    SELECT line_id, unnest(['sku', 'memo']) AS column_name, unnest([e.sku, e.memo]) AS x, unnest([a.sku, a.memo]) AS y
    FROM e JOIN a USING (line_id)
),
squeezed AS (
    SELECT *,
        trim(regexp_replace(x, '[ \t\r\n]+', ' ', 'g'), ' ') AS short_x,
        trim(regexp_replace(y, '[ \t\r\n]+', ' ', 'g'), ' ') AS short_y
    FROM texts WHERE x IS DISTINCT FROM y
)
SELECT line_id, column_name, CASE
    WHEN (x IS NULL AND y = '') OR (x = '' AND y IS NULL) THEN 'null_vs_empty'
    WHEN x IS NULL OR y IS NULL THEN 'null_mismatch'
    WHEN short_x = short_y THEN 'white_space'
    WHEN nfc_normalize(short_x) = nfc_normalize(short_y) THEN 'unicode_form'
    WHEN lower(nfc_normalize(short_x)) = lower(nfc_normalize(short_y)) THEN 'letter_case'
    WHEN starts_with(x, y) THEN 'truncated'
    ELSE 'other' END AS cause
FROM squeezed
