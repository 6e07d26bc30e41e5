SELECT
    coalesce(e.category, a.category) AS category,
    count(*) FILTER (e.score_id IS NOT NULL AND a.score_id IS NOT NULL) AS n_pairs,
    n_pairs - count(e.score - a.score) AS n_unknown,
    count(*) FILTER (abs(e.score - a.score) <= 0.01::DOUBLE) AS n_within,
    count(*) FILTER (NOT abs(e.score - a.score) <= 0.01::DOUBLE) AS n_violations
FROM demand_scores e FULL JOIN demand_scores_vpc a ON e.category IS NOT DISTINCT FROM a.category
GROUP BY 1
