WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
profiles AS (
    SELECT side, 'line_id' AS column_name,
        count(*) FILTER (line_id IS NULL) AS nulls, count(DISTINCT line_id) AS "distinct",
        count(*) FILTER (line_id = 0) AS zeros, count(*) FILTER (line_id < 0) AS negatives
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'invoice_no' AS column_name,
        count(*) FILTER (invoice_no IS NULL) AS nulls, count(DISTINCT invoice_no) AS "distinct",
        count(*) FILTER (invoice_no = '') AS "empty", coalesce(max(length(invoice_no)), 0) AS max_length
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'account_id' AS column_name,
        count(*) FILTER (account_id IS NULL) AS nulls, count(DISTINCT account_id) AS "distinct",
        count(*) FILTER (account_id = 0) AS zeros, count(*) FILTER (account_id < 0) AS negatives
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'sku' AS column_name,
        count(*) FILTER (sku IS NULL) AS nulls, count(DISTINCT sku) AS "distinct",
        count(*) FILTER (sku = '') AS "empty", coalesce(max(length(sku)), 0) AS max_length
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'depot' AS column_name,
        count(*) FILTER (depot IS NULL) AS nulls, count(DISTINCT depot) AS "distinct",
        count(*) FILTER (depot = '') AS "empty", coalesce(max(length(depot)), 0) AS max_length
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'currency' AS column_name,
        count(*) FILTER (currency IS NULL) AS nulls, count(DISTINCT currency) AS "distinct",
        count(*) FILTER (currency = '') AS "empty", coalesce(max(length(currency)), 0) AS max_length
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'booked_at' AS column_name,
        count(*) FILTER (booked_at IS NULL) AS nulls, count(DISTINCT booked_at) AS "distinct"
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'quantity' AS column_name,
        count(*) FILTER (quantity IS NULL) AS nulls, count(DISTINCT quantity) AS "distinct",
        count(*) FILTER (quantity = 0) AS zeros, count(*) FILTER (quantity < 0) AS negatives
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'unit_price' AS column_name,
        count(*) FILTER (unit_price IS NULL) AS nulls, count(DISTINCT unit_price) AS "distinct",
        count(*) FILTER (unit_price = 0) AS zeros, count(*) FILTER (unit_price < 0) AS negatives,
        count(*) FILTER (NOT isfinite(unit_price)) AS non_finite
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'net_amount' AS column_name,
        count(*) FILTER (net_amount IS NULL) AS nulls, count(DISTINCT net_amount) AS "distinct",
        count(*) FILTER (net_amount = 0) AS zeros, count(*) FILTER (net_amount < 0) AS negatives
    FROM lines GROUP BY side
    UNION ALL BY NAME
    SELECT side, 'memo' AS column_name,
        count(*) FILTER (memo IS NULL) AS nulls, count(DISTINCT memo) AS "distinct",
        count(*) FILTER (memo = '') AS "empty", coalesce(max(length(memo)), 0) AS max_length
    FROM lines GROUP BY side
)
SELECT
    column_name,
    metric,
    coalesce(max(figure) FILTER (side = 'expected'), 0) AS expected_value,
    coalesce(max(figure) FILTER (side = 'actual'), 0) AS actual_value,
    expected_value = actual_value AS agrees
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (side, column_name)) INTO NAME metric VALUE figure)
GROUP BY column_name, metric
