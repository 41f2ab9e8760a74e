-- The surviving row of each run, source, name and cell of the table `listings`.
SELECT run_no, md5(id::VARCHAR || geohash_150m) AS generated_id, id AS original_id, name, name_cleaned, name_hash,
       geohash_1200m, geohash_150m, latitude, longitude, source, run_at AS updated_at,
       source || ':' || geohash_1200m || ':' || coalesce(name_hash, '') AS node_key,
       count(*) OVER (PARTITION BY run_no, source, name_hash, geohash_1200m) AS group_rows
FROM ${describe_listings}
WHERE position_status = 'USABLE'
QUALIFY row_number() OVER (
    PARTITION BY run_no, source, name_hash, geohash_1200m
    ORDER BY id DESC, abs(latitude) + abs(longitude) DESC, name, latitude, longitude, run_at DESC
) = 1
