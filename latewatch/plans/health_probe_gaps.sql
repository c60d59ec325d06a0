-- The ten longest gaps between consecutive uptime-monitor health checks, per environment.
WITH p AS (SELECT DISTINCT * FROM service_log WHERE request_id = 'uptime-probe' AND input_schema = 'health'),
g AS (SELECT environment, lag(ts) OVER (PARTITION BY environment ORDER BY ts) AS gap_start, ts AS gap_end FROM p)
SELECT CAST(row_number() OVER (ORDER BY epoch(gap_end) - epoch(gap_start) DESC, gap_start, environment) AS INTEGER) AS rank,
       environment, gap_start, gap_end, epoch(gap_end) - epoch(gap_start) AS gap_seconds
FROM g WHERE gap_start IS NOT NULL
ORDER BY rank LIMIT 10
