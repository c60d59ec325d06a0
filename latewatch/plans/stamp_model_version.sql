-- Version label each deployed revision stamps: override, else registry version, else 'unknown'.
WITH s AS (SELECT DISTINCT ON (revision, effective_from) * FROM traffic_splits),
l AS (SELECT revision, arg_max(artifact_uri, effective_from) AS artifact_uri, arg_max(environment, effective_from) AS environment,
             arg_max(version_override, effective_from) AS version_override FROM s GROUP BY revision)
SELECT l.revision, l.artifact_uri, l.environment, coalesce(l.version_override, r.version, 'unknown') AS model_version
FROM l LEFT JOIN model_registry r USING (artifact_uri)
