-- Ten-bin histogram of served scores (empty bins included) and late share per model version.
WITH p AS (SELECT DISTINCT * FROM service_log
           WHERE input_schema = 'PredictRequest' AND prediction.risk_score BETWEEN 0 AND 1 AND NOT isnan(prediction.risk_score)),
b AS (SELECT model_version, CAST(least(floor(10 * prediction.risk_score), 9) AS INTEGER) AS bin, prediction.delay_risk AS dr FROM p),
tot AS (SELECT model_version, count(*) AS total, count(*) FILTER (WHERE dr = 1) AS pos FROM b GROUP BY ALL),
grid AS (SELECT model_version, total, pos, unnest(range(0, 10)) AS bin FROM tot),
c AS (SELECT model_version, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT g.model_version, CAST(g.bin AS INTEGER) AS bin, coalesce(c.n, 0) AS n, coalesce(c.n, 0)::DOUBLE / g.total AS share,
       g.pos::DOUBLE / g.total AS positive_share
FROM grid g LEFT JOIN c ON c.model_version IS NOT DISTINCT FROM g.model_version AND c.bin = g.bin
