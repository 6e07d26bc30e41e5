WITH newest AS (
    SELECT DISTINCT * FROM accounts_vpc
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST) = 1
),
versions AS (SELECT account_id, count(*) AS n FROM accounts_vpc GROUP BY account_id)
SELECT account_id, coalesce(n, 0) AS n_versions, CASE
    WHEN n IS NULL THEN 'missing'
    WHEN accounts.account_id IS NULL THEN 'unexpected'
    WHEN account_id IN (SELECT account_id FROM newest GROUP BY account_id HAVING count(*) > 1) THEN 'ambiguous'
    WHEN account_id IN (SELECT account_id FROM (FROM newest INTERSECT FROM accounts)) THEN 'equal'
    ELSE 'changed' END AS status
FROM accounts FULL JOIN versions USING (account_id)
