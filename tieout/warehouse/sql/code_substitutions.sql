WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
codes AS (
    SELECT
        unnest(['sku', 'depot', 'currency']) AS column_name,
        unnest([e.sku, e.depot, e.currency]) AS value_expected,
        unnest([a.sku, a.depot, a.currency]) AS value_actual
    FROM e JOIN a USING (line_id)
)
SELECT *, count(*) AS n_lines FROM codes WHERE value_expected IS DISTINCT FROM value_actual GROUP BY ALL
