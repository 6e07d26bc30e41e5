WITH converted AS (
    SELECT
        payment_id,
        account_id,
        invoice_no AS invoice_ref,
        try_cast(round(amount::DECIMAL(38, 4), 2) AS DECIMAL(12, 2)) AS amount,
        pay_method AS channel,
        if(regexp_full_match(paid_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND paid_on >= '0001', try_cast(paid_on AS DATE), NULL)
            AS paid_on,
        if(regexp_full_match(batch_no, '[0-9]{1,9}'), try_cast(batch_no AS INT), NULL) AS batch_no,
        bank_ref
    FROM payments
),
loaded AS (SELECT * EXCLUDE (loaded_on, load_job) FROM payments_vpc),
surplus AS (
    SELECT 'expected' AS side, * FROM (FROM converted EXCEPT ALL FROM loaded)
    UNION ALL
    SELECT 'actual', * FROM (FROM loaded EXCEPT ALL FROM converted)
)
SELECT * EXCLUDE (side), side, count(*) AS n_rows FROM surplus GROUP BY ALL
