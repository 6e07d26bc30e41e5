WITH surplus AS (
    SELECT 'expected' AS side, * FROM (FROM accounts EXCEPT ALL FROM accounts_vpc)
    UNION ALL
    SELECT 'actual', * FROM (FROM accounts_vpc EXCEPT ALL FROM accounts)
)
SELECT * FROM surplus
