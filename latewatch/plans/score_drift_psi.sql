-- Daily population stability index of production scores against January 2026.
WITH p AS (SELECT DISTINCT * FROM service_log
           WHERE input_schema = 'PredictRequest' AND environment = 'production'
             AND prediction.risk_score BETWEEN 0 AND 1 AND NOT isnan(prediction.risk_score)),
b AS (SELECT CAST(ts AS DATE) AS day, CAST(least(floor(10 * prediction.risk_score), 9) AS INTEGER) AS bin FROM p),
bins AS (SELECT unnest(range(0, 10)) AS bin),
base AS (SELECT bins.bin, (SELECT count(*) FROM b WHERE day < DATE '2026-02-01' AND b.bin = bins.bin)::DOUBLE
                         / (SELECT count(*) FROM b WHERE day < DATE '2026-02-01') AS share FROM bins),
days AS (SELECT day, count(*) AS n FROM b WHERE day >= DATE '2026-02-01' GROUP BY day),
daily AS (SELECT d.day, d.n, bins.bin, (SELECT count(*) FROM b WHERE b.day = d.day AND b.bin = bins.bin)::DOUBLE / d.n AS share
          FROM days d, bins),
psi AS (SELECT daily.day, daily.n,
               sum((CASE WHEN daily.share = 0 THEN 0.0001 ELSE daily.share END - CASE WHEN base.share = 0 THEN 0.0001 ELSE base.share END)
                   * ln(CASE WHEN daily.share = 0 THEN 0.0001 ELSE daily.share END / CASE WHEN base.share = 0 THEN 0.0001 ELSE base.share END)) AS psi
        FROM daily JOIN base USING (bin) GROUP BY ALL)
SELECT day, n, psi, psi > 0.2 AS drifted FROM psi
