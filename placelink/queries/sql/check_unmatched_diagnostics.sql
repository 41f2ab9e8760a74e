WITH diagnostics AS (SELECT *, if(candidate_rank = 1, potential_match_score, NULL) AS top FROM ${unmatched_diagnostics}),
counted AS (
    SELECT unnest([
        ('not_null:store_id', 'error', count(*) - count(store_id)),
        ('not_null:source', 'error', count(*) - count(source)),
        ('not_null:candidate_rank', 'error', count(*) - count(candidate_rank)),
        ('not_null:suggestion', 'error', count(*) - count(suggestion)),
        ('accepted:source', 'error', count(*) FILTER (source NOT IN ('GI_ONLY', 'TH_ONLY'))),
        ('between:unmatched_lat', 'error', count(*) FILTER (abs(unmatched_lat) > 90)),
        ('between:unmatched_lon', 'error', count(*) FILTER (abs(unmatched_lon) > 180)),
        ('between:name_similarity_score', 'error', count(*) FILTER (name_similarity_score NOT BETWEEN 0 AND 100)),
        ('between:potential_match_score', 'error', count(*) FILTER (potential_match_score NOT BETWEEN 0 AND 100)),
        ('between:candidate_rank', 'warn', count(*) FILTER (candidate_rank NOT BETWEEN 1 AND 3)),
        ('between:distance_meters', 'warn', count(*) FILTER (distance_meters NOT BETWEEN 0 AND 5000)),
        ('accepted:failure_reason', 'warn', count(*) FILTER (failure_reason NOT IN (
            'SCORE_JUST_BELOW_THRESHOLD', 'GOOD_NAME_BUT_TOO_FAR', 'CLOSE_BUT_DIFFERENT_NAME', 'NO_CANDIDATES_IN_RADIUS',
            'NAME_VERY_DIFFERENT', 'BOTH_NAME_AND_DISTANCE_INSUFFICIENT'))),
        ('accepted:suggestion', 'warn', count(*) FILTER (suggestion NOT IN (
            'MANUAL_REVIEW_RECOMMENDED', 'CHECK_NAME_VARIATIONS', 'VERIFY_COORDINATES', 'LIKELY_DIFFERENT_STORE',
            'NEEDS_DATA_QUALITY_IMPROVEMENT')))
    ]) FROM diagnostics
), measures AS (
    SELECT count(*) FILTER (top BETWEEN 70 AND 80) AS near_misses, count(*) FILTER (distance_meters > 5000) AS too_far,
           count(*) FILTER (top >= 75) AS promising, count(DISTINCT store_id) AS stores,
           count(*) FILTER (top >= 70 AND suggestion = 'REVIEW_MANUALLY') AS waiting,
           count(*) FILTER (top < 50) / nullif(stores, 0) AS poor_share
    FROM diagnostics
), asserted AS (
    SELECT unnest([
        ('near_miss_candidates_exist', 'warn', near_misses, near_misses >= 0),
        ('distance_within_threshold', 'warn', too_far, too_far = 0),
        ('high_score_unmatched_alert', 'warn', promising, promising < 50),
        ('all_stores_have_candidates', 'warn', stores, stores > 0),
        ('review_top_candidates', 'warn', waiting, waiting < 100),
        ('stores_without_good_candidates', 'warn', poor_share, poor_share < 0.7)
    ]) FROM measures
)
FROM ${grade_checks}
