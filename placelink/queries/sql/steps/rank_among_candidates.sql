-- The three nearest rows `b` of the table `candidates` for each unmatched store `a` in the table `dimension`.
WITH unmatched AS (
    SELECT store_id, record_status, store_name AS name, coalesce(gi_name_cleaned, th_name_cleaned) AS name_cleaned,
           coalesce(gi_name_hash, th_name_hash) AS name_hash, latitude, longitude, geohash_1200m, geohash_150m, updated_at
    FROM dimension WHERE record_status <> 'MATCHED'
), pairs AS (
    -- Five kilometres span under 0.05 degrees of latitude and, away from the poles, under 0.3 of longitude.
    SELECT a, b
    FROM (SELECT *, floor(latitude / 0.05) + unnest([-1, 0, 1]) AS band FROM unmatched) a
    JOIN candidates b ON a.band = floor(b.latitude / 0.05) AND b.source = if(a.record_status = 'GI_ONLY', 'TH', 'GI')
    WHERE abs(a.latitude) > 80 OR abs(a.longitude - b.longitude) NOT BETWEEN 0.3 AND 359.7
)
SELECT *, row_number() OVER (
    PARTITION BY a.store_id
    ORDER BY distance_meters, b.generated_id, b.name_hash, b.geohash_1200m, a.name_hash, a.geohash_1200m
)::INT AS candidate_rank
FROM ${score_pairs} WHERE distance_meters < 5000 QUALIFY candidate_rank <= 3
