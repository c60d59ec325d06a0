-- Activity sessions per revision split at idle gaps over fifteen minutes.
WITH d AS (SELECT DISTINCT * FROM service_log),
s AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY revision ORDER BY ts) IS NULL
                       OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY revision ORDER BY ts)) > 900 THEN 1 ELSE 0 END AS new_session FROM d),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY revision ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT revision, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_rows,
       count(*) FILTER (WHERE input_schema = 'PredictRequest') AS n_predictions,
       arg_min(latency_ms, (ts, request_id)) FILTER (WHERE input_schema = 'PredictRequest') AS first_latency_ms
FROM n GROUP BY revision, sid
