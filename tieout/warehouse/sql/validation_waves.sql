WITH RECURSIVE legacy AS (FROM catalog_columns WHERE NOT ends_with(table_name, '_vpc')),
feeds AS (SELECT DISTINCT source_table, table_name FROM legacy WHERE source_table IN (SELECT table_name FROM legacy)),
reaches(one, other) AS (
    SELECT DISTINCT table_name, table_name FROM legacy
    UNION SELECT one, table_name FROM reaches JOIN feeds ON source_table = other
),
grouped AS (
    SELECT there.one AS table_name, min(there.other) AS group_name, count(*) AS group_size
    FROM reaches there JOIN reaches back ON back.one = there.other AND back.other = there.one
    GROUP BY there.one
),
steps AS (
    SELECT DISTINCT source.group_name AS earlier, fed.group_name AS later
    FROM feeds JOIN grouped fed USING (table_name) JOIN grouped source ON source.table_name = source_table
    WHERE earlier != later
),
waves(group_name, wave) AS (
    SELECT DISTINCT group_name, 1 FROM grouped
    UNION SELECT later, wave + 1 FROM waves JOIN steps ON earlier = group_name
)
SELECT table_name, group_name, group_size, max(wave) AS wave FROM grouped JOIN waves USING (group_name) GROUP BY ALL
