WITH nodes AS (SELECT *, node_key AS node FROM ${first_prepared}),
linkable AS (
    SELECT node, name_cleaned, latitude, longitude
    FROM nodes ANTI JOIN (FROM ${coordinate_pileups} WHERE is_placeholder) USING (latitude, longitude)
), pairs AS (
    SELECT a, b FROM linkable a JOIN linkable b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
), links AS MATERIALIZED (
    SELECT a.node AS node, b.node AS other FROM ${score_pairs} WHERE match_score > 80
)
SELECT node_key, source, original_id, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size,
       first(name) OVER (PARTITION BY component ORDER BY source, original_id DESC, node_key) AS golden_name
FROM nodes JOIN ${label_components} USING (node)
