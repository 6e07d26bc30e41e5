WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
cells AS (
    SELECT
        side,
        ['line_id', 'invoice_no', 'account_id', 'sku', 'booked_at'] AS names,
        [line_id::TEXT, invoice_no, account_id::TEXT, sku, booked_at::TEXT] AS texts
    FROM lines
),
keys AS (
    SELECT
        if(i = j, names[i], names[i] || ',' || names[j]) AS candidate,
        count(*) FILTER (side = 'expected') AS m,
        count(*) FILTER (side = 'actual') AS n
    FROM cells, range(1, 6) AS one(i), range(1, 6) AS other(j)
    WHERE i <= j
    GROUP BY candidate, texts[i], texts[j]
)
SELECT
    candidate,
    count(*) FILTER (m > 0) AS n_keys_expected,
    count(*) FILTER (n > 0) AS n_keys_actual,
    count(*) FILTER (m > 0 AND n > 0) AS n_keys_shared,
    max(greatest(m, n)) AS largest_group,
    sum(m * n)::BIGINT AS n_pairs
FROM keys GROUP BY candidate
