-- Accuracy of model 1.0.0 per normalised plant and overall ('*').
WITH RECURSIVE cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM purchase_orders))
  WHERE rn = 1 AND change_type <> 'D'),
valid AS (SELECT * FROM cur WHERE order_qty IS NOT NULL AND lead_time_days IS NOT NULL AND NOT isnan(lead_time_days) AND NOT isinf(lead_time_days) AND vendor_reliability_score IS NOT NULL AND NOT isnan(vendor_reliability_score) AND NOT isinf(vendor_reliability_score) AND days_until_due IS NOT NULL AND NOT isnan(days_until_due) AND NOT isinf(days_until_due) AND historical_delay_rate IS NOT NULL AND NOT isnan(historical_delay_rate) AND NOT isinf(historical_delay_rate) AND inventory_buffer_days IS NOT NULL AND NOT isnan(inventory_buffer_days) AND NOT isinf(inventory_buffer_days) AND order_qty >= 1 AND lead_time_days >= 0 AND vendor_reliability_score >= 0 AND days_until_due >= 0 AND historical_delay_rate >= 0 AND inventory_buffer_days >= 0 AND vendor_reliability_score <= 1 AND historical_delay_rate <= 1),
s_nodes AS (
  SELECT DISTINCT tree_id, node_id, feature, threshold, left_id, right_id, leaf_value, tree_weight
  FROM model_trees WHERE artifact_uri = 'models/delay-risk/1.0.0/model.bin'),
s_walk AS (
  SELECT l.po_line_id, l.order_qty, l.lead_time_days, l.vendor_reliability_score, l.days_until_due, l.historical_delay_rate, l.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM valid l JOIN s_nodes n ON n.node_id = 0
  UNION ALL
  SELECT w.po_line_id, w.order_qty, w.lead_time_days, w.vendor_reliability_score, w.days_until_due, w.historical_delay_rate, w.inventory_buffer_days, n.tree_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value, n.tree_weight
  FROM s_walk w JOIN s_nodes n ON n.tree_id = w.tree_id
   AND n.node_id = CASE WHEN CASE w.feature WHEN 'order_qty' THEN CAST(w.order_qty AS DOUBLE) WHEN 'lead_time_days' THEN CAST(w.lead_time_days AS DOUBLE) WHEN 'vendor_reliability_score' THEN CAST(w.vendor_reliability_score AS DOUBLE) WHEN 'days_until_due' THEN CAST(w.days_until_due AS DOUBLE) WHEN 'historical_delay_rate' THEN CAST(w.historical_delay_rate AS DOUBLE) WHEN 'inventory_buffer_days' THEN CAST(w.inventory_buffer_days AS DOUBLE) END <= w.threshold THEN w.left_id ELSE w.right_id END
  WHERE w.feature IS NOT NULL),
s AS (
  SELECT po_line_id, 1.0 / (1.0 + exp(-list_reduce(list(tree_weight * leaf_value ORDER BY tree_id), lambda a, b: a + b))) AS risk_score
  FROM s_walk WHERE feature IS NULL GROUP BY po_line_id),
lab AS (SELECT v.*, s.risk_score, CASE WHEN s.risk_score >= 0.5 THEN 1 ELSE 0 END AS pred
        FROM valid v JOIN s USING (po_line_id) WHERE v.delay_risk IS NOT NULL),
g AS (SELECT upper(regexp_replace(plant, '^\s+|\s+$', '', 'g')) AS plant, delay_risk AS y, pred FROM lab),
c AS (
  SELECT plant, count(*) AS n, count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn FROM g GROUP BY plant
  UNION ALL
  SELECT '*', count(*), count(*) FILTER (WHERE y = 1 AND pred = 1), count(*) FILTER (WHERE y = 0 AND pred = 1),
         count(*) FILTER (WHERE y = 1 AND pred = 0), count(*) FILTER (WHERE y = 0 AND pred = 0) FROM g)
SELECT plant, n, (tp + tn)::DOUBLE / n AS accuracy FROM c
