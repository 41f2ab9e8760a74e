WITH listings AS (SELECT *, 0 AS run_no FROM ${valid_deliveries}), prepared AS ${describe_listings},
pairs AS (FROM ${same_cell_pairs} WHERE abs(epoch_us(a.updated_at) - epoch_us(b.updated_at)) <= 24 * 3.6e9)
SELECT a.delivery_id AS gi_delivery_id, b.delivery_id AS th_delivery_id, a.geohash_1200m AS geohash_1200m,
       match_score, distance_meters, greatest(a.updated_at, b.updated_at) AS paired_at
FROM ${score_pairs} WHERE match_score > 80
