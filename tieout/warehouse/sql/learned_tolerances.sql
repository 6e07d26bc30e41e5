WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
verdicts AS (
    FROM diff_reviews WHERE verdict IN ('benign', 'defect')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
examples AS (
    SELECT e.currency, abs(e.net_amount::DECIMAL(19, 4) - a.net_amount) AS gap, verdict = 'benign' AS is_benign
    FROM e JOIN a USING (line_id) JOIN verdicts USING (line_id) WHERE e.net_amount != a.net_amount
),
tried AS (SELECT DISTINCT currency, unnest([0, gap])::DECIMAL(19, 4) AS learned_tolerance FROM examples)
SELECT
    tried.*,
    count(*) AS n_examples,
    count(*) FILTER ((gap <= learned_tolerance) != is_benign) AS n_errors,
    count(*) FILTER ((gap <= 0.01) != is_benign) AS n_errors_default
FROM tried JOIN examples ON tried.currency IS NOT DISTINCT FROM examples.currency
GROUP BY tried.currency, learned_tolerance
QUALIFY row_number() OVER (PARTITION BY tried.currency ORDER BY n_errors, learned_tolerance) = 1
