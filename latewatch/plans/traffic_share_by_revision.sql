-- Observed against configured share of production predictions per revision and deployment period.
WITH prod AS (SELECT DISTINCT ON (revision, effective_from) * FROM traffic_splits WHERE environment = 'production'),
starts AS (SELECT DISTINCT effective_from AS period_start FROM prod),
periods AS (SELECT period_start, coalesce(lead(period_start) OVER (ORDER BY period_start), TIMESTAMPTZ '2026-07-01 00:00:00+00') AS period_end FROM starts),
conf AS (SELECT p.period_start, p.period_end, s.revision, arg_max(s.traffic_percent, s.effective_from) AS configured_percent
         FROM periods p JOIN prod s ON s.effective_from <= p.period_start GROUP BY ALL),
preds AS (SELECT DISTINCT * FROM service_log WHERE input_schema = 'PredictRequest'),
obs AS (SELECT p.period_start, l.revision, count(*) AS n FROM preds l JOIN periods p ON l.ts >= p.period_start AND l.ts < p.period_end
        WHERE l.environment = 'production' GROUP BY ALL),
tot AS (SELECT period_start, sum(n) AS total FROM obs GROUP BY ALL),
both_ AS (SELECT coalesce(c.period_start, o.period_start) AS period_start, coalesce(c.revision, o.revision) AS revision,
          coalesce(c.configured_percent, 0) AS configured_percent, coalesce(o.n, 0) AS n
          FROM conf c FULL JOIN obs o ON c.period_start = o.period_start AND c.revision = o.revision)
SELECT b.period_start, b.revision, CAST(b.configured_percent AS INTEGER) AS configured_percent, b.n,
       coalesce(100.0 * b.n / t.total, 0.0) AS observed_percent
FROM both_ b LEFT JOIN tot t USING (period_start) WHERE b.configured_percent > 0 OR b.n > 0
