-- Health per environment as of 2026-07-01 from the distinct log rows.
WITH d AS (SELECT DISTINCT * FROM service_log WHERE ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT environment, 'healthy' AS status,
       arg_max(model_version, (ts, request_id)) FILTER (WHERE model_version IS NOT NULL) AS model_version,
       round(epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch(min(ts)), 2) AS uptime_seconds,
       max(ts) FILTER (WHERE input_schema = 'PredictRequest') AS last_prediction_at
FROM d GROUP BY environment
