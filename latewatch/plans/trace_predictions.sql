-- Every logged prediction of each disputed request; disputes without a match keep one row of nulls.
WITH p AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest')
SELECT d.dispute_id, p.request_id, p.ts, p.model_version, p.revision, p.prediction.risk_score AS risk_score, p.prediction.delay_risk AS delay_risk
FROM disputes d LEFT JOIN p ON lower(regexp_replace(d.request_id, '^\s+|\s+$', '', 'g')) = lower(p.request_id)
