WITH orphans AS (
    SELECT 'expected' AS side, account_id FROM invoice_lines ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'actual', account_id FROM invoice_lines_vpc ANTI JOIN accounts_vpc USING (account_id)
)
SELECT
    account_id,
    count(*) FILTER (side = 'expected') AS n_orphans_expected,
    count(*) FILTER (side = 'actual') AS n_orphans_actual,
    CASE WHEN n_orphans_expected = 0 THEN 'introduced' WHEN n_orphans_actual = 0 THEN 'gone' ELSE 'inherited'
        END AS kind
FROM orphans WHERE account_id IS NOT NULL GROUP BY account_id
