-- Accuracy, precision, recall, F1 and exact ROC area of every servable model on labelled lines.
WITH RECURSIVE cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM purchase_orders))
  WHERE rn = 1 AND change_type <> 'D'),
valid AS (SELECT * FROM cur WHERE order_qty IS NOT NULL AND lead_time_days IS NOT NULL AND NOT isnan(lead_time_days) AND NOT isinf(lead_time_days) AND vendor_reliability_score IS NOT NULL AND NOT isnan(vendor_reliability_score) AND NOT isinf(vendor_reliability_score) AND days_until_due IS NOT NULL AND NOT isnan(days_until_due) AND NOT isinf(days_until_due) AND historical_delay_rate IS NOT NULL AND NOT isnan(historical_delay_rate) AND NOT isinf(historical_delay_rate) AND inventory_buffer_days IS NOT NULL AND NOT isnan(inventory_buffer_days) AND NOT isinf(inventory_buffer_days) AND order_qty >= 1 AND lead_time_days >= 0 AND vendor_reliability_score >= 0 AND days_until_due >= 0 AND historical_delay_rate >= 0 AND inventory_buffer_days >= 0 AND vendor_reliability_score <= 1 AND historical_delay_rate <= 1),
m0_nodes AS (
  SELECT DISTINCT tree_id, node_id, feature, threshold, left_id, right_id, leaf_value, tree_weight
  FROM model_trees WHERE artifact_uri = 'models/delay-risk/1.0.0/model.bin'),
m0_walk AS (
  SELECT l.po_line_id, l.order_qty, l.lead_time_days, l.vendor_reliability_score, l.days_until_due, l.historical_delay_rate, l.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM valid l JOIN m0_nodes n ON n.node_id = 0
  UNION ALL
  SELECT w.po_line_id, w.order_qty, w.lead_time_days, w.vendor_reliability_score, w.days_until_due, w.historical_delay_rate, w.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM m0_walk w JOIN m0_nodes n ON n.tree_id = w.tree_id
   AND n.node_id = CASE WHEN CASE w.feature WHEN 'order_qty' THEN CAST(w.order_qty AS DOUBLE) WHEN 'lead_time_days' THEN CAST(w.lead_time_days AS DOUBLE) WHEN 'vendor_reliability_score' THEN CAST(w.vendor_reliability_score AS DOUBLE) WHEN 'days_until_due' THEN CAST(w.days_until_due AS DOUBLE) WHEN 'historical_delay_rate' THEN CAST(w.historical_delay_rate AS DOUBLE) WHEN 'inventory_buffer_days' THEN CAST(w.inventory_buffer_days AS DOUBLE) END <= w.threshold THEN w.left_id ELSE w.right_id END
  WHERE w.feature IS NOT NULL),
m0 AS (
  SELECT po_line_id, 1.0 / (1.0 + exp(-list_reduce(list(tree_weight * leaf_value ORDER BY tree_id), lambda a, b: a + b))) AS risk_score
  FROM m0_walk WHERE feature IS NULL GROUP BY po_line_id),
m1_nodes AS (
  SELECT DISTINCT tree_id, node_id, feature, threshold, left_id, right_id, leaf_value, tree_weight
  FROM model_trees WHERE artifact_uri = 'models/delay-risk/1.1.0/model.bin'),
m1_walk AS (
  SELECT l.po_line_id, l.order_qty, l.lead_time_days, l.vendor_reliability_score, l.days_until_due, l.historical_delay_rate, l.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM valid l JOIN m1_nodes n ON n.node_id = 0
  UNION ALL
  SELECT w.po_line_id, w.order_qty, w.lead_time_days, w.vendor_reliability_score, w.days_until_due, w.historical_delay_rate, w.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM m1_walk w JOIN m1_nodes n ON n.tree_id = w.tree_id
   AND n.node_id = CASE WHEN CASE w.feature WHEN 'order_qty' THEN CAST(w.order_qty AS DOUBLE) WHEN 'lead_time_days' THEN CAST(w.lead_time_days AS DOUBLE) WHEN 'vendor_reliability_score' THEN CAST(w.vendor_reliability_score AS DOUBLE) WHEN 'days_until_due' THEN CAST(w.days_until_due AS DOUBLE) WHEN 'historical_delay_rate' THEN CAST(w.historical_delay_rate AS DOUBLE) WHEN 'inventory_buffer_days' THEN CAST(w.inventory_buffer_days AS DOUBLE) END <= w.threshold THEN w.left_id ELSE w.right_id END
  WHERE w.feature IS NOT NULL),
m1 AS (
  SELECT po_line_id, 1.0 / (1.0 + exp(-list_reduce(list(tree_weight * leaf_value ORDER BY tree_id), lambda a, b: a + b))) AS risk_score
  FROM m1_walk WHERE feature IS NULL GROUP BY po_line_id),
m2_nodes AS (
  SELECT DISTINCT tree_id, node_id, feature, threshold, left_id, right_id, leaf_value, tree_weight
  FROM model_trees WHERE artifact_uri = 'models/delay-risk/1.2.0/model.bin'),
m2_walk AS (
  SELECT l.po_line_id, l.order_qty, l.lead_time_days, l.vendor_reliability_score, l.days_until_due, l.historical_delay_rate, l.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM valid l JOIN m2_nodes n ON n.node_id = 0
  UNION ALL
  SELECT w.po_line_id, w.order_qty, w.lead_time_days, w.vendor_reliability_score, w.days_until_due, w.historical_delay_rate, w.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM m2_walk w JOIN m2_nodes n ON n.tree_id = w.tree_id
   AND n.node_id = CASE WHEN CASE w.feature WHEN 'order_qty' THEN CAST(w.order_qty AS DOUBLE) WHEN 'lead_time_days' THEN CAST(w.lead_time_days AS DOUBLE) WHEN 'vendor_reliability_score' THEN CAST(w.vendor_reliability_score AS DOUBLE) WHEN 'days_until_due' THEN CAST(w.days_until_due AS DOUBLE) WHEN 'historical_delay_rate' THEN CAST(w.historical_delay_rate AS DOUBLE) WHEN 'inventory_buffer_days' THEN CAST(w.inventory_buffer_days AS DOUBLE) END <= w.threshold THEN w.left_id ELSE w.right_id END
  WHERE w.feature IS NOT NULL),
m2 AS (
  SELECT po_line_id, 1.0 / (1.0 + exp(-list_reduce(list(tree_weight * leaf_value ORDER BY tree_id), lambda a, b: a + b))) AS risk_score
  FROM m2_walk WHERE feature IS NULL GROUP BY po_line_id),
m3_nodes AS (
  SELECT DISTINCT tree_id, node_id, feature, threshold, left_id, right_id, leaf_value, tree_weight
  FROM model_trees WHERE artifact_uri = 'models/delay-risk/legacy/model.bin'),
m3_walk AS (
  SELECT l.po_line_id, l.order_qty, l.lead_time_days, l.vendor_reliability_score, l.days_until_due, l.historical_delay_rate, l.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM valid l JOIN m3_nodes n ON n.node_id = 0
  UNION ALL
  SELECT w.po_line_id, w.order_qty, w.lead_time_days, w.vendor_reliability_score, w.days_until_due, w.historical_delay_rate, w.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM m3_walk w JOIN m3_nodes n ON n.tree_id = w.tree_id
   AND n.node_id = CASE WHEN CASE w.feature WHEN 'order_qty' THEN CAST(w.order_qty AS DOUBLE) WHEN 'lead_time_days' THEN CAST(w.lead_time_days AS DOUBLE) WHEN 'vendor_reliability_score' THEN CAST(w.vendor_reliability_score AS DOUBLE) WHEN 'days_until_due' THEN CAST(w.days_until_due AS DOUBLE) WHEN 'historical_delay_rate' THEN CAST(w.historical_delay_rate AS DOUBLE) WHEN 'inventory_buffer_days' THEN CAST(w.inventory_buffer_days AS DOUBLE) END <= w.threshold THEN w.left_id ELSE w.right_id END
  WHERE w.feature IS NOT NULL),
m3 AS (
  SELECT po_line_id, 1.0 / (1.0 + exp(-list_reduce(list(tree_weight * leaf_value ORDER BY tree_id), lambda a, b: a + b))) AS risk_score
  FROM m3_walk WHERE feature IS NULL GROUP BY po_line_id),
allm AS (SELECT po_line_id, 'models/delay-risk/1.0.0/model.bin' AS artifact_uri, risk_score FROM m0 UNION ALL SELECT po_line_id, 'models/delay-risk/1.1.0/model.bin' AS artifact_uri, risk_score FROM m1 UNION ALL SELECT po_line_id, 'models/delay-risk/1.2.0/model.bin' AS artifact_uri, risk_score FROM m2 UNION ALL SELECT po_line_id, 'models/delay-risk/legacy/model.bin' AS artifact_uri, risk_score FROM m3),
scored AS (SELECT a.po_line_id, a.artifact_uri, coalesce(r.version, 'unknown') AS model_version, a.risk_score,
                  CASE WHEN a.risk_score >= 0.5 THEN 1 ELSE 0 END AS pred, v.delay_risk
           FROM allm a JOIN model_registry r USING (artifact_uri) JOIN valid v USING (po_line_id) WHERE v.delay_risk IS NOT NULL),
groups AS (SELECT artifact_uri AS grp, risk_score, delay_risk FROM scored),
per_score AS (SELECT grp, risk_score, count(*) FILTER (WHERE delay_risk = 1) AS pos, count(*) FILTER (WHERE delay_risk = 0) AS neg FROM groups GROUP BY grp, risk_score),
ranked AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY grp ORDER BY risk_score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM per_score),
auc AS (SELECT grp, sum(pos) AS positives, sum(neg) AS negatives,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
        FROM ranked GROUP BY grp),
c AS (SELECT artifact_uri, model_version, count(*) AS n,
             count(*) FILTER (WHERE delay_risk = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE delay_risk = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE delay_risk = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE delay_risk = 0 AND pred = 0) AS tn
      FROM scored GROUP BY ALL)
SELECT c.artifact_uri, c.model_version, c.n, auc.positives::BIGINT AS positives, (tp + tn)::DOUBLE / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1_score, auc.auc
FROM c JOIN auc ON auc.grp = c.artifact_uri
