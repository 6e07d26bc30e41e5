WITH ids AS (
    SELECT line_id, count(*) AS n, row_number() OVER (ORDER BY line_id) AS place FROM invoice_lines GROUP BY line_id
),
missing AS (
    SELECT *, place - row_number() OVER (ORDER BY line_id) AS run FROM ids ANTI JOIN invoice_lines_vpc USING (line_id)
)
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS n_ids, sum(n)::BIGINT AS n_rows
FROM missing GROUP BY run
