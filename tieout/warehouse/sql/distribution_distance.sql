WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc),
ranked AS (
    SELECT side, currency, 'quantity' AS measure, dense_rank() OVER (ORDER BY quantity) AS place
    FROM lines WHERE isfinite(quantity::DOUBLE)
    UNION ALL
    SELECT side, currency, 'unit_price' AS measure, dense_rank() OVER (ORDER BY unit_price) AS place
    FROM lines WHERE isfinite(unit_price::DOUBLE)
    UNION ALL
    SELECT side, currency, 'net_amount' AS measure, dense_rank() OVER (ORDER BY net_amount) AS place
    FROM lines WHERE isfinite(net_amount::DOUBLE)
),
shares AS (
    SELECT *,
        count(*) FILTER (side = 'expected') OVER up_to / nullif(count(*) FILTER (side = 'expected') OVER whole, 0) AS e,
        count(*) FILTER (side = 'actual') OVER up_to / nullif(count(*) FILTER (side = 'actual') OVER whole, 0) AS a
    FROM ranked
    WINDOW whole AS (PARTITION BY measure, currency), up_to AS (PARTITION BY measure, currency ORDER BY place)
)
SELECT
    measure,
    currency,
    count(*) FILTER (side = 'expected') AS n_expected,
    count(*) FILTER (side = 'actual') AS n_actual,
    max(abs(e - a)) AS distance
FROM shares GROUP BY measure, currency
