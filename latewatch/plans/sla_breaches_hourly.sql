-- Hourly predictions slower than one second per revision.
WITH p AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest' AND latency_ms IS NOT NULL)
SELECT date_trunc('hour', ts) AS hour, revision, count(*) AS n,
       count(*) FILTER (WHERE latency_ms > 1000) AS n_breach,
       (count(*) FILTER (WHERE latency_ms > 1000))::DOUBLE / count(*) AS breach_share,
       max(latency_ms) AS worst_ms
FROM p GROUP BY ALL
