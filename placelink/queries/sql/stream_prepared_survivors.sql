WITH listings AS (SELECT *, 0 AS run_no, NULL AS run_at FROM ${valid_deliveries})
SELECT source, name_hash, geohash_1200m, generated_id, original_id, name, latitude, longitude, group_rows AS deliveries
FROM ${prepare_listings}
