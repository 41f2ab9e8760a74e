WITH exchanged AS (
    WITH listings AS (
        SELECT DISTINCT id, name, t.longitude AS latitude, t.latitude AS longitude FROM th_stores t WHERE t.latitude <> t.longitude
    )
    SELECT id, name, name_cleaned, latitude, longitude FROM ${describe_listings} WHERE position_status = 'USABLE'
), pairs AS (
    SELECT a, b FROM exchanged a JOIN ${first_prepared} b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE b.source = 'GI'
)
SELECT a.id AS id, a.name AS name, a.longitude AS latitude, a.latitude AS longitude,
       b.original_id AS gi_original_id, match_score, distance_meters
FROM ${score_pairs} WHERE match_score > 80
QUALIFY row_number() OVER (PARTITION BY a ORDER BY match_score DESC, distance_meters, b.original_id) = 1
