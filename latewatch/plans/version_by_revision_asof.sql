-- Each prediction against the split in force for its revision and environment at its time.
WITH s AS (SELECT DISTINCT ON (revision, effective_from) * FROM traffic_splits),
preds AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest'),
hit AS (
  SELECT p.request_id, p.ts, p.revision, p.model_version, p.environment, p.ingested_at, p.latency_ms, p.message, p.prediction,
         arg_max(s.traffic_percent, s.effective_from) AS traffic_percent,
         arg_max(coalesce(s.version_override, r.version, 'unknown'), s.effective_from) AS expected_version,
         count(s.revision) AS n_split
  FROM preds p LEFT JOIN s ON s.revision = p.revision AND s.environment = p.environment AND s.effective_from <= p.ts
  LEFT JOIN model_registry r ON r.artifact_uri = s.artifact_uri
  GROUP BY ALL)
SELECT request_id, ts, revision, model_version,
       CASE WHEN n_split > 0 THEN expected_version END AS expected_version,
       CASE WHEN n_split > 0 THEN CAST(traffic_percent AS INTEGER) END AS traffic_percent,
       n_split = 0 OR model_version IS DISTINCT FROM expected_version AS version_mismatch,
       n_split = 0 OR traffic_percent = 0 AS off_traffic
FROM hit
