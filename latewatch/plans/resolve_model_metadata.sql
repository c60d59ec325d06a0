-- Metadata of each stored model as serving loads it, with its tree count.
SELECT r.artifact_uri,
       NOT (r.version IS NULL AND r.trained_at IS NULL AND r.features IS NULL) AS has_metadata,
       coalesce(r.features, ['order_qty', 'lead_time_days', 'vendor_reliability_score', 'days_until_due', 'historical_delay_rate', 'inventory_buffer_days']) AS features,
       coalesce(r.version, 'unknown') AS model_version,
       CAST((SELECT count(DISTINCT tree_id) FROM model_trees t WHERE t.artifact_uri = r.artifact_uri) AS INTEGER) AS n_trees
FROM model_registry r
