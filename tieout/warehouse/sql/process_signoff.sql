WITH shapes AS (
    SELECT
        'invoice_lines' AS table_name,
        (SELECT count(*) FROM invoice_lines) AS legacy_rows,
        (SELECT count(*) FROM invoice_lines_vpc) AS copy_rows,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE invoice_lines)) AS legacy_fields,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE invoice_lines_vpc)) AS copy_fields
    UNION ALL
    SELECT
        'accounts' AS table_name,
        (SELECT count(*) FROM accounts) AS legacy_rows,
        (SELECT count(*) FROM accounts_vpc) AS copy_rows,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE accounts)) AS legacy_fields,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE accounts_vpc)) AS copy_fields
    UNION ALL
    SELECT
        'demand_scores' AS table_name,
        (SELECT count(*) FROM demand_scores) AS legacy_rows,
        (SELECT count(*) FROM demand_scores_vpc) AS copy_rows,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE demand_scores)) AS legacy_fields,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE demand_scores_vpc)) AS copy_fields
    UNION ALL
    SELECT
        'payments' AS table_name,
        (SELECT count(*) FROM payments) AS legacy_rows,
        (SELECT count(*) FROM payments_vpc) AS copy_rows,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE payments)) AS legacy_fields,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE payments_vpc)) AS copy_fields
),
invoice_lines_ranked AS (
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
accounts_ranked AS (
    SELECT *, (account_name, sector, is_active, opened_on, address, tags, prefs, updated_at) AS exact_part,
        row_number() OVER (PARTITION BY is_copy, exact_part ORDER BY account_id, parent_id, credit_limit) AS pair_no
    FROM (SELECT false AS is_copy, * FROM accounts UNION ALL SELECT true, * FROM accounts_vpc)
),
accounts_matched AS (
    SELECT
        'accounts' AS table_name,
        (SELECT count(*) FROM (FROM accounts INTERSECT ALL FROM accounts_vpc)) AS n_equal,
        count(*) AS n_agreeing
    FROM accounts_ranked e JOIN accounts_ranked a ON e.exact_part IS NOT DISTINCT FROM a.exact_part
        AND e.pair_no = a.pair_no
    WHERE a.is_copy AND NOT e.is_copy
        AND (e.account_id IS NOT DISTINCT FROM a.account_id
            OR abs(e.account_id::HUGEINT - a.account_id) <= 0.01) IS TRUE
        AND (e.parent_id IS NOT DISTINCT FROM a.parent_id OR abs(e.parent_id::HUGEINT - a.parent_id) <= 0.01) IS TRUE
        AND (e.credit_limit IS NOT DISTINCT FROM a.credit_limit OR abs(e.credit_limit - a.credit_limit) <= 0.01) IS TRUE
),
demand_scores_ranked AS (
    SELECT *, (category) AS exact_part,
        row_number() OVER (PARTITION BY is_copy, exact_part ORDER BY score_id, score) AS pair_no
    FROM (SELECT false AS is_copy, * FROM demand_scores UNION ALL SELECT true, * FROM demand_scores_vpc)
),
demand_scores_matched AS (
    SELECT
        'demand_scores' AS table_name,
        (SELECT count(*) FROM (FROM demand_scores INTERSECT ALL FROM demand_scores_vpc)) AS n_equal,
        count(*) AS n_agreeing
    FROM demand_scores_ranked e JOIN demand_scores_ranked a ON e.exact_part IS NOT DISTINCT FROM a.exact_part
        AND e.pair_no = a.pair_no
    WHERE a.is_copy AND NOT e.is_copy
        AND (e.score_id IS NOT DISTINCT FROM a.score_id OR abs(e.score_id::HUGEINT - a.score_id) <= 0.01) IS TRUE
        AND (e.score IS NOT DISTINCT FROM a.score OR abs(e.score - a.score) <= 0.01::DOUBLE) IS TRUE
),
matched AS (FROM invoice_lines_matched UNION ALL FROM accounts_matched UNION ALL FROM demand_scores_matched)
SELECT
    process_name,
    count(*) FILTER (greatest(copy_rows, legacy_rows) = n_agreeing) AS n_passed,
    count(copy_rows) - n_passed AS n_failed,
    count(*) - count(copy_rows) AS n_error,
    n_passed = count(*) AS ready
FROM (SELECT DISTINCT process_name, table_name FROM process_tables)
LEFT JOIN shapes USING (table_name) LEFT JOIN matched USING (table_name)
GROUP BY process_name
