-- The unmatched stores of the table `dimension`, explained by their nearest rows of the table `candidates`.
SELECT a.store_id AS store_id, a.record_status AS source, a.name AS unmatched_name,
    a.name_cleaned AS unmatched_name_cleaned, a.name_hash AS unmatched_name_hash,
    a.latitude AS unmatched_lat, a.longitude AS unmatched_lon,
    a.geohash_1200m AS unmatched_geohash_1200m, a.geohash_150m AS unmatched_geohash_150m,
    b.geohash_1200m AS closest_geohash_1200m, b.geohash_150m AS closest_geohash_150m, candidate_rank,
    b.name AS closest_candidate_name, b.name_cleaned AS closest_candidate_name_cleaned,
    b.name_hash AS closest_candidate_name_hash, b.original_id AS closest_candidate_id,
    b.latitude AS closest_candidate_lat, b.longitude AS closest_candidate_lon,
    s AS name_similarity_score, round(d) AS distance_meters, match_score AS potential_match_score,
    CASE WHEN floor(match_score) = 80 THEN 'SCORE_JUST_BELOW_THRESHOLD'
         WHEN s >= 80 AND d >= 150 THEN 'GOOD_NAME_BUT_TOO_FAR'
         WHEN s < 80 AND d < 150 THEN 'CLOSE_BUT_DIFFERENT_NAME'
         WHEN s < 60 THEN 'NAME_VERY_DIFFERENT'
         ELSE 'BOTH_NAME_AND_DISTANCE_INSUFFICIENT' END AS failure_reason,
    CASE WHEN match_score >= 75 THEN 'MANUAL_REVIEW_RECOMMENDED'
         WHEN s >= 70 AND d < 200 THEN 'CHECK_NAME_VARIATIONS'
         WHEN d > 500 THEN 'VERIFY_COORDINATES'
         WHEN s < 50 THEN 'LIKELY_DIFFERENT_STORE'
         ELSE 'NEEDS_DATA_QUALITY_IMPROVEMENT' END AS suggestion,
    a.updated_at AS updated_at
FROM (SELECT *, name_similarity AS s, distance_meters AS d FROM ${rank_among_candidates})
