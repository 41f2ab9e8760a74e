WITH landed AS (
    WITH listings AS (
        SELECT *, 0 AS run_no, NULL AS run_at, 'LANDED' AS source FROM ${standardize_landed_stores} WHERE bad_field IS NULL
    ) FROM ${prepare_listings}
), known AS (
    WITH listings AS (SELECT store_id, store_name AS name, latitude, longitude FROM ${unify_stores}) FROM ${describe_listings}
), pairs AS (
    SELECT a, b FROM landed a JOIN known b ON a.geohash_1200m = b.geohash_1200m
), links AS (
    SELECT a.node_key AS node_key, b.store_id AS store_id, match_score, distance_meters FROM ${score_pairs} WHERE match_score > 80
    QUALIFY row_number() OVER (PARTITION BY a.node_key ORDER BY match_score DESC, distance_meters, b.store_id) = 1
)
SELECT geohash_1200m, name_hash, original_id, name, if(store_id IS NULL, 'NEW_STORE', 'LINKED') AS link_status,
       store_id, match_score, distance_meters
FROM landed LEFT JOIN links USING (node_key)
