-- Distinct non-delete change rows breaking the order contract, with their errors in feature order.
WITH d AS (SELECT DISTINCT * FROM purchase_orders WHERE change_type <> 'D'),
e AS (
  SELECT po_line_id, updated_at, list_filter([
    CASE WHEN order_qty IS NULL THEN 'order_qty:missing' WHEN order_qty < 1 THEN 'order_qty:greater_than_equal' END,
    CASE WHEN lead_time_days IS NULL THEN 'lead_time_days:missing' WHEN isnan(lead_time_days) OR isinf(lead_time_days) THEN 'lead_time_days:not_finite' WHEN lead_time_days < 0 THEN 'lead_time_days:greater_than_equal' END,
    CASE WHEN vendor_reliability_score IS NULL THEN 'vendor_reliability_score:missing' WHEN isnan(vendor_reliability_score) OR isinf(vendor_reliability_score) THEN 'vendor_reliability_score:not_finite' WHEN vendor_reliability_score < 0 THEN 'vendor_reliability_score:greater_than_equal' WHEN vendor_reliability_score > 1 THEN 'vendor_reliability_score:less_than_equal' END,
    CASE WHEN days_until_due IS NULL THEN 'days_until_due:missing' WHEN isnan(days_until_due) OR isinf(days_until_due) THEN 'days_until_due:not_finite' WHEN days_until_due < 0 THEN 'days_until_due:greater_than_equal' END,
    CASE WHEN historical_delay_rate IS NULL THEN 'historical_delay_rate:missing' WHEN isnan(historical_delay_rate) OR isinf(historical_delay_rate) THEN 'historical_delay_rate:not_finite' WHEN historical_delay_rate < 0 THEN 'historical_delay_rate:greater_than_equal' WHEN historical_delay_rate > 1 THEN 'historical_delay_rate:less_than_equal' END,
    CASE WHEN inventory_buffer_days IS NULL THEN 'inventory_buffer_days:missing' WHEN isnan(inventory_buffer_days) OR isinf(inventory_buffer_days) THEN 'inventory_buffer_days:not_finite' WHEN inventory_buffer_days < 0 THEN 'inventory_buffer_days:greater_than_equal' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM d)
SELECT po_line_id, updated_at, errors FROM e WHERE len(errors) > 0
