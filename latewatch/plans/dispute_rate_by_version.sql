-- Disputes per thousand served predictions per model version.
WITH p AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest'),
served AS (SELECT model_version, count(DISTINCT request_id) AS n_predictions FROM p GROUP BY model_version),
hits AS (SELECT p.model_version, count(DISTINCT d.dispute_id) AS n_disputed
         FROM disputes d JOIN p ON lower(regexp_replace(d.request_id, '^\s+|\s+$', '', 'g')) = lower(p.request_id) GROUP BY p.model_version)
SELECT s.model_version, s.n_predictions, coalesce(h.n_disputed, 0) AS n_disputed,
       1000.0 * coalesce(h.n_disputed, 0) / s.n_predictions AS per_thousand
FROM served s LEFT JOIN hits h ON s.model_version IS NOT DISTINCT FROM h.model_version
