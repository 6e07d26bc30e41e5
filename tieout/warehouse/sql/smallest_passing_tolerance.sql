WITH scores AS (SELECT 'expected' AS side, * FROM demand_scores UNION ALL SELECT 'actual', * FROM demand_scores_vpc),
sorted AS (
    SELECT
        category,
        coalesce(list(score ORDER BY score) FILTER (side = 'expected'), []) AS e,
        coalesce(list(score ORDER BY score) FILTER (side = 'actual'), []) AS a
    FROM scores WHERE isfinite(score) GROUP BY category
)
SELECT
    category,
    len(e) AS n_expected,
    len(a) AS n_actual,
    CASE WHEN len(e) = len(a) THEN list_max([abs(pair[1] - pair[2]) FOR pair IN list_zip(e, a)])
        END AS tolerance_needed,
    (tolerance_needed <= 0.01::DOUBLE) IS TRUE AS passed
FROM sorted
