WITH outcomes AS (
    SELECT
        payment_id,
        CASE
            WHEN amount IS NULL THEN 'was_null'
            WHEN abs(amount) >= 9999999999.995 THEN 'lost'
            WHEN round(amount, 2) != amount THEN 'altered'
            ELSE 'kept'
        END AS amount,
        CASE
            WHEN paid_on IS NULL THEN 'was_null'
            WHEN regexp_full_match(paid_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(paid_on AS DATE)) > 0
                THEN 'kept'
            ELSE 'lost'
        END AS paid_on,
        CASE
            WHEN batch_no IS NULL THEN 'was_null'
            WHEN NOT regexp_full_match(batch_no, '[0-9]{1,9}') THEN 'lost'
            WHEN batch_no LIKE '0_%' THEN 'altered'
            ELSE 'kept'
        END AS batch_no
    FROM payments
)
SELECT column_name, outcome, count(*) AS n_rows, min(payment_id) AS example_payment_id
FROM outcomes UNPIVOT (outcome FOR column_name IN (amount, paid_on, batch_no))
GROUP BY ALL
