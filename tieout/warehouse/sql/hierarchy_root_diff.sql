WITH RECURSIVE parents AS (
    SELECT 'expected' AS side, account_id, min(parent_id) AS parent_id FROM accounts GROUP BY account_id
    UNION ALL
    SELECT 'actual', account_id, min(parent_id) FROM accounts_vpc GROUP BY account_id
),
descended AS (
    SELECT side, account_id, account_id AS root, 0 AS depth
    FROM parents child ANTI JOIN parents above ON above.side = child.side AND above.account_id = child.parent_id
    UNION ALL
    SELECT child.side, child.account_id, root, depth + 1
    FROM descended JOIN parents child ON child.side = descended.side AND child.parent_id = descended.account_id
),
placed AS (FROM parents LEFT JOIN descended USING (side, account_id))
SELECT account_id, e.root AS root_expected, a.root AS root_actual, e.depth AS depth_expected, a.depth AS depth_actual
FROM placed e JOIN placed a USING (account_id)
WHERE e.side = 'expected' AND a.side = 'actual' AND (e.root IS DISTINCT FROM a.root OR e.depth IS DISTINCT FROM a.depth)
