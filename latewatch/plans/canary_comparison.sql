-- Latency, score and late share of canary and stable revisions in each canary period.
WITH prod AS (SELECT DISTINCT ON (revision, effective_from) * FROM traffic_splits WHERE environment = 'production'),
starts AS (SELECT DISTINCT effective_from AS period_start FROM prod),
periods AS (SELECT period_start, coalesce(lead(period_start) OVER (ORDER BY period_start), TIMESTAMPTZ '2026-07-01 00:00:00+00') AS period_end FROM starts),
conf AS (SELECT p.period_start, p.period_end, s.revision, arg_max(s.traffic_percent, s.effective_from) AS configured_percent
         FROM periods p JOIN prod s ON s.effective_from <= p.period_start GROUP BY ALL),
preds AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest'),
canary AS (SELECT DISTINCT period_start FROM conf WHERE configured_percent > 0 AND configured_percent < 50),
roles AS (SELECT c.period_start, c.period_end, c.revision,
                 CASE WHEN c.configured_percent > 0 AND c.configured_percent < 50 THEN 'canary' WHEN c.configured_percent > 50 THEN 'stable' END AS role
          FROM conf c JOIN canary USING (period_start))
SELECT r.period_start, r.role, r.revision, count(*) AS n, quantile_cont(l.latency_ms, 0.5) AS p50_ms, quantile_cont(l.latency_ms, 0.95) AS p95_ms,
       avg(l.prediction.risk_score) AS mean_score, (count(*) FILTER (WHERE l.prediction.delay_risk = 1))::DOUBLE / count(*) AS positive_share
FROM roles r JOIN preds l ON l.revision = r.revision AND l.ts >= r.period_start AND l.ts < r.period_end
WHERE r.role IS NOT NULL GROUP BY ALL
