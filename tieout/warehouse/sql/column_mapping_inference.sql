WITH e_text AS (
    SELECT COLUMNS(*)::TEXT FROM (SELECT * REPLACE (rtrim(rtrim(amount::TEXT, '0'), '.') AS amount) FROM payments)
),
a_text AS (
    SELECT COLUMNS(*)::TEXT FROM (SELECT * REPLACE (rtrim(rtrim(amount::TEXT, '0'), '.') AS amount) FROM payments_vpc)
),
e AS (SELECT DISTINCT * FROM (UNPIVOT e_text ON COLUMNS(*) INTO NAME expected_column VALUE item)),
a AS (SELECT DISTINCT * FROM (UNPIVOT a_text ON COLUMNS(*) INTO NAME actual_column VALUE item)),
positions AS (SELECT column_name AS actual_column, row_number() OVER () AS ordinal FROM (DESCRIBE payments_vpc)),
best AS (
    SELECT expected_column, actual_column, n_shared, n_shared / (n_expected + n_actual - n_shared) AS similarity
    FROM (SELECT expected_column, actual_column, count(*) AS n_shared FROM e JOIN a USING (item) GROUP BY ALL)
    JOIN (SELECT expected_column, count(*) AS n_expected FROM e GROUP BY ALL) USING (expected_column)
    JOIN (SELECT actual_column, count(*) AS n_actual FROM a GROUP BY ALL) USING (actual_column)
    JOIN positions USING (actual_column)
    QUALIFY row_number() OVER (PARTITION BY expected_column ORDER BY similarity DESC, ordinal) = 1
)
SELECT expected_column, actual_column, coalesce(n_shared, 0) AS n_shared, coalesce(similarity, 0) AS similarity
FROM (SELECT column_name AS expected_column FROM (DESCRIBE payments)) LEFT JOIN best USING (expected_column)
