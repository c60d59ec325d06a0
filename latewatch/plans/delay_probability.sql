-- Noise-free delay logit and its logistic probability for current lines with finite features.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM purchase_orders))
  WHERE rn = 1 AND change_type <> 'D'),
f AS (SELECT *, 0.002 * order_qty + 0.08 * lead_time_days - 2.5 * vendor_reliability_score - 0.12 * days_until_due
                + 2.0 * historical_delay_rate - 0.15 * inventory_buffer_days AS base_logit
      FROM cur
      WHERE order_qty IS NOT NULL
        AND lead_time_days IS NOT NULL AND NOT isnan(lead_time_days) AND NOT isinf(lead_time_days)
        AND vendor_reliability_score IS NOT NULL AND NOT isnan(vendor_reliability_score) AND NOT isinf(vendor_reliability_score)
        AND days_until_due IS NOT NULL AND NOT isnan(days_until_due) AND NOT isinf(days_until_due)
        AND historical_delay_rate IS NOT NULL AND NOT isnan(historical_delay_rate) AND NOT isinf(historical_delay_rate)
        AND inventory_buffer_days IS NOT NULL AND NOT isnan(inventory_buffer_days) AND NOT isinf(inventory_buffer_days))
SELECT po_line_id, base_logit, 1.0 / (1.0 + exp(-base_logit)) AS delay_probability FROM f
