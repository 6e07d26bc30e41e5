WITH marked AS (
    SELECT *, false AS is_missing FROM invoice_lines
    UNION ALL
    SELECT *, true FROM (FROM invoice_lines EXCEPT ALL FROM invoice_lines_vpc)
),
segments AS (
    SELECT
        dimension,
        segment_value,
        date_trunc('week', booked_at)::DATE AS week_start,
        count(*) FILTER (NOT is_missing) AS n_rows,
        count(*) FILTER (is_missing) AS n_missing
    FROM marked UNPIVOT INCLUDE NULLS (segment_value FOR dimension IN (depot, currency))
    GROUP BY ALL
),
overall AS (
    SELECT count(*) FILTER (NOT is_missing) AS all_rows, count(*) FILTER (is_missing) AS all_missing FROM marked
)
SELECT segments.*, (n_missing / n_rows) / (all_missing / all_rows) AS lift
FROM segments, overall
WHERE n_missing >= 5 AND n_missing * all_rows >= 2 * all_missing * n_rows
