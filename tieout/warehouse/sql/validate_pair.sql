WITH invoice_lines_ranked AS (
    SELECT *, (invoice_no, sku, depot, currency, booked_at, memo) AS exact_part,
        row_number() OVER (PARTITION BY is_copy, exact_part ORDER BY line_id, account_id, quantity, unit_price,
            net_amount) AS pair_no
    FROM (SELECT false AS is_copy, * FROM invoice_lines UNION ALL SELECT true, * FROM invoice_lines_vpc)
),
invoice_lines_matched AS (
    SELECT
        'invoice_lines' AS table_name,
        (SELECT count(*) FROM (FROM invoice_lines INTERSECT ALL FROM invoice_lines_vpc)) AS n_equal,
        count(*) AS n_agreeing
    FROM invoice_lines_ranked e JOIN invoice_lines_ranked a ON e.exact_part IS NOT DISTINCT FROM a.exact_part
        AND e.pair_no = a.pair_no
    WHERE a.is_copy AND NOT e.is_copy
        AND (e.line_id IS NOT DISTINCT FROM a.line_id OR abs(e.line_id::HUGEINT - a.line_id) <= 0.01) IS TRUE
        AND (e.account_id IS NOT DISTINCT FROM a.account_id
            OR abs(e.account_id::HUGEINT - a.account_id) <= 0.01) IS TRUE
        AND (e.quantity IS NOT DISTINCT FROM a.quantity OR abs(e.quantity::HUGEINT - a.quantity) <= 0.01) IS TRUE
        AND (e.unit_price IS NOT DISTINCT FROM a.unit_price OR abs(e.unit_price - a.unit_price) <= 0.01::DOUBLE) IS TRUE
        AND (e.net_amount IS NOT DISTINCT FROM a.net_amount OR abs(e.net_amount - a.net_amount) <= 0.01) IS TRUE
),
sizes AS (SELECT count(*) FILTER (NOT is_copy) AS m, count(*) FILTER (is_copy) AS n FROM invoice_lines_ranked),
fields AS (
    SELECT
        (SELECT list((column_name, column_type)) FROM (DESCRIBE invoice_lines)) AS e,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE invoice_lines_vpc)) AS a
)
SELECT
    unnest(['schema', 'row_count', 'exact', 'approx']) AS check_name,
    if(unnest([e = a, m = n, greatest(m, n) = n_equal, greatest(m, n) = n_agreeing]), 'pass', 'fail') AS status,
    unnest([len(e), m, m - n_equal, m - n_agreeing]) AS n_expected,
    unnest([len(a), n, n - n_equal, n - n_agreeing]) AS n_actual
FROM invoice_lines_matched, sizes, fields
