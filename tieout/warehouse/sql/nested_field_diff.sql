WITH e AS (FROM accounts QUALIFY count(*) OVER (PARTITION BY account_id) = 1),
a AS (FROM accounts_vpc QUALIFY count(*) OVER (PARTITION BY account_id) = 1),
pairs AS (SELECT account_id, e, a FROM e JOIN a USING (account_id)),
addressed AS (FROM pairs WHERE e.address IS NOT NULL AND a.address IS NOT NULL)
SELECT account_id, 'address' AS path, 'null_mismatch' AS kind FROM pairs
    WHERE (e.address IS NULL) != (a.address IS NULL)
UNION ALL
SELECT account_id, 'address.street', if(e.address.street IS NULL
    OR a.address.street IS NULL, 'null_mismatch', 'changed')
FROM addressed WHERE e.address.street IS DISTINCT FROM a.address.street
UNION ALL
SELECT account_id, 'address.city', if(e.address.city IS NULL OR a.address.city IS NULL, 'null_mismatch', 'changed')
FROM addressed WHERE e.address.city IS DISTINCT FROM a.address.city
UNION ALL
SELECT account_id, 'address.postcode', if(e.address.postcode IS NULL
    OR a.address.postcode IS NULL, 'null_mismatch', 'changed')
FROM addressed WHERE e.address.postcode IS DISTINCT FROM a.address.postcode
UNION ALL
SELECT account_id, 'address.lat', if(e.address.lat IS NULL OR a.address.lat IS NULL, 'null_mismatch', 'changed')
FROM addressed WHERE e.address.lat IS DISTINCT FROM a.address.lat
    AND (abs(e.address.lat - a.address.lat) <= 0.01::DOUBLE) IS NOT TRUE
UNION ALL
SELECT account_id, 'address.lon', if(e.address.lon IS NULL OR a.address.lon IS NULL, 'null_mismatch', 'changed')
FROM addressed WHERE e.address.lon IS DISTINCT FROM a.address.lon
    AND (abs(e.address.lon - a.address.lon) <= 0.01::DOUBLE) IS NOT TRUE
UNION ALL
SELECT account_id, 'tags', CASE
    WHEN e.tags IS NULL OR a.tags IS NULL THEN 'null_mismatch'
    WHEN list_sort(e.tags) IS NOT DISTINCT FROM list_sort(a.tags) THEN 'reordered'
    ELSE 'changed' END
FROM pairs WHERE e.tags IS DISTINCT FROM a.tags
