-- Each pass accepts the pairs that come first for both their stores, and drops the other pairs of those stores.
WITH RECURSIVE prepared AS ${first_prepared}, pairs AS ${any_cell_pairs},
ranked AS MATERIALIZED (
    SELECT a.node_key AS gi_node_key, b.node_key AS th_node_key, a.original_id AS gi_original_id,
           b.original_id AS th_original_id, match_score, distance_meters,
           row_number() OVER (ORDER BY match_score DESC, distance_meters, a.node_key, b.node_key) AS place
    FROM ${score_pairs} WHERE match_score > 80
), passes AS (
    SELECT *, false AS accepted FROM ranked
    UNION ALL
    SELECT * REPLACE (
        (place = min(place) OVER (PARTITION BY gi_node_key) AND place = min(place) OVER (PARTITION BY th_node_key)) AS accepted
    ) FROM (
        FROM passes
        QUALIFY NOT (bool_or(accepted) OVER (PARTITION BY gi_node_key) OR bool_or(accepted) OVER (PARTITION BY th_node_key))
    )
)
SELECT * EXCLUDE (place, accepted) FROM passes WHERE accepted
