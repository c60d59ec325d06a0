-- Model features that contract orders do not carry, with the serving error message.
WITH r AS (SELECT artifact_uri, coalesce(features, ['order_qty', 'lead_time_days', 'vendor_reliability_score', 'days_until_due', 'historical_delay_rate', 'inventory_buffer_days']) AS features FROM model_registry),
m AS (SELECT artifact_uri, features, list_filter(features, lambda f: NOT list_contains(['order_qty', 'lead_time_days', 'vendor_reliability_score', 'days_until_due', 'historical_delay_rate', 'inventory_buffer_days'], f)) AS missing FROM r)
SELECT artifact_uri, features, missing,
       CASE WHEN len(missing) > 0 THEN 'Missing required features: ' || array_to_string(missing, ', ') || '. Expected: ' || array_to_string(features, ', ') END AS detail
FROM m
