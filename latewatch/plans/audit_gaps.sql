SELECT coalesce(p.request_id, s.request_id) AS request_id,
       CASE WHEN p.n IS NULL THEN 'no_event' WHEN p.request_id IS NULL THEN 'no_id' ELSE 'no_inputs' END AS gap,
       coalesce(p.n, 0) AS n_predictions, p.first_ts, p.last_ts
FROM (
  SELECT request_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
  FROM (SELECT DISTINCT * FROM service_log) WHERE input_schema = 'PredictRequest' GROUP BY request_id
) p FULL JOIN score_inputs s ON p.request_id = s.request_id
WHERE p.request_id IS NULL OR s.request_id IS NULL
