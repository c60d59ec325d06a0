-- Daily event volumes per environment over the distinct log rows.
WITH d AS (SELECT DISTINCT * FROM service_log)
SELECT CAST(ts AS DATE) AS day, environment,
       count(*) FILTER (WHERE input_schema = 'PredictRequest') AS n_predictions,
       count(*) FILTER (WHERE input_schema = 'health') AS n_health,
       count(*) FILTER (WHERE input_schema = 'health' AND request_id = 'uptime-probe') AS n_probe,
       count(*) FILTER (WHERE starts_with(message, 'Application startup complete')) AS n_startups,
       count(*) FILTER (WHERE level = 'WARNING') AS n_warnings,
       count(*) FILTER (WHERE level = 'ERROR') AS n_errors,
       count(*) AS n_rows
FROM d GROUP BY ALL
