WITH listings AS ${valid_deliveries},
pairs AS (
    SELECT lag(d) OVER (PARTITION BY source, id ORDER BY updated_at NULLS FIRST, delivery_id) AS a, d AS b
    FROM ${describe_listings} d
)
SELECT b.delivery_id AS delivery_id, b.source AS source, b.id AS id, a.delivery_id AS previous_delivery_id,
       a.name_cleaned IS DISTINCT FROM b.name_cleaned AS renamed,
       if(a.position_status = 'USABLE' AND b.position_status = 'USABLE', distance_meters, NULL) AS moved_meters,
       a.geohash_150m <> b.geohash_150m AS changed_cell, a.delivery_id > b.delivery_id AS out_of_order
FROM (
    WITH steps AS (FROM pairs WHERE a.delivery_id IS NOT NULL),
    measured AS (WITH pairs AS (FROM steps WHERE a.geohash_150m || b.geohash_150m IS NOT NULL) FROM ${score_pairs})
    FROM measured UNION ALL BY NAME FROM steps WHERE a.geohash_150m || b.geohash_150m IS NULL
)
