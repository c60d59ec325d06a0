-- Last served prediction per request id and the number of times it was served.
WITH p AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest' AND request_id IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS n_served,
             row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, ingested_at DESC, prediction.risk_score DESC) AS rn FROM p)
SELECT request_id, n_served, ts, model_version, revision, prediction.risk_score AS risk_score, prediction.delay_risk AS delay_risk
FROM r WHERE rn = 1
