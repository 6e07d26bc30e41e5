WITH e AS (FROM invoice_lines QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
a AS (FROM invoice_lines_vpc QUALIFY count(*) OVER (PARTITION BY line_id) = 1),
shifts AS (
    SELECT e.depot, e.booked_at, epoch_us(a.booked_at) - epoch_us(e.booked_at) AS micros, CASE
        WHEN micros IS NULL THEN 'null_mismatch'
        WHEN a.booked_at = date_trunc('millisecond', e.booked_at) THEN 'cut_to_millis'
        WHEN a.booked_at = date_trunc('second', e.booked_at) THEN 'cut_to_seconds'
        WHEN micros % 900_000_000 = 0 AND abs(micros) <= 14 * 3_600_000_000 THEN 'zone_shift'
        ELSE 'other' END AS kind
    FROM e JOIN a USING (line_id) WHERE e.booked_at IS DISTINCT FROM a.booked_at
)
SELECT
    depot,
    kind,
    if(kind = 'zone_shift', micros // 60_000_000, 0)::INT AS shift_minutes,
    count(*) AS n_lines,
    min(booked_at) AS first_booked_at,
    max(booked_at) AS last_booked_at
FROM shifts GROUP BY ALL
