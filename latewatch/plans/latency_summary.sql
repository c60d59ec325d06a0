-- Exact latency percentiles (linear interpolation at (n-1)p) per model version and day.
WITH p AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest' AND latency_ms IS NOT NULL)
SELECT model_version, CAST(ts AS DATE) AS day, count(*) AS n,
       quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99, max(latency_ms) AS max_ms,
       avg(CASE WHEN latency_ms > 1000 THEN 1.0 ELSE 0.0 END) AS over_sla
FROM p GROUP BY ALL
