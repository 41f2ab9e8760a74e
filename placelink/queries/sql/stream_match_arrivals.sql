WITH arrivals AS (WITH listings AS ${valid_deliveries} FROM ${describe_listings}),
pairs AS (SELECT a, b FROM arrivals a JOIN ${first_prepared} b ON a.geohash_1200m = b.geohash_1200m AND a.source <> b.source),
best AS (
    SELECT a.delivery_id AS delivery_id, b.original_id AS matched_id, match_score, distance_meters
    FROM ${score_pairs} WHERE match_score > 80
    QUALIFY row_number() OVER (PARTITION BY a.delivery_id ORDER BY match_score DESC, distance_meters, b.original_id) = 1
)
SELECT delivery_id, source, id,
       CASE WHEN position_status <> 'USABLE' THEN 'NO_POSITION' WHEN match_score IS NULL THEN 'UNMATCHED' ELSE 'MATCHED' END AS outcome,
       matched_id, match_score, distance_meters
FROM arrivals LEFT JOIN best USING (delivery_id)
