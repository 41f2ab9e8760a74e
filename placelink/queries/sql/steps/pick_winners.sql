-- The best accepted pair of each GI key in the table `pairs`.
FROM ${score_pairs}
WHERE match_score > 80
QUALIFY row_number() OVER (
    PARTITION BY a.run_no, a.generated_id
    ORDER BY match_score DESC, distance_meters, b.generated_id, b.name_hash, a.name_hash, b.geohash_1200m, a.geohash_1200m
) = 1
