-- Logged predictions breaking the response contract, with their problems in order.
WITH p AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest'),
e AS (SELECT request_id, ts, list_filter([
  CASE WHEN prediction.risk_score IS NULL OR isnan(prediction.risk_score) OR prediction.risk_score < 0 OR prediction.risk_score > 1 THEN 'score_range' END,
  CASE WHEN prediction.confidence IS NULL OR isnan(prediction.confidence) OR prediction.confidence < 0 OR prediction.confidence > 1 THEN 'confidence_range' END,
  CASE WHEN prediction.delay_risk IS NULL OR prediction.delay_risk NOT IN (0, 1) THEN 'class' END,
  CASE WHEN prediction.model_version IS NULL OR prediction.model_version = '' THEN 'version' END
  ], lambda x: x IS NOT NULL) AS problems FROM p)
SELECT request_id, ts, problems FROM e WHERE len(problems) > 0
