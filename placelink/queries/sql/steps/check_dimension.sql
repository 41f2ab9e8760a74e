-- The declared checks on the table `dimension`.
WITH counted AS (
    SELECT unnest([
        ('not_null:store_id', 'error', count(*) - count(store_id)),
        ('not_null:store_name', 'error', count(*) - count(store_name)),
        ('not_null:latitude', 'error', count(*) - count(latitude)),
        ('not_null:longitude', 'error', count(*) - count(longitude)),
        ('not_null:match_score', 'error', count(*) - count(match_score)),
        ('not_null:record_status', 'error', count(*) - count(record_status)),
        ('not_null:data_quality_flag', 'error', count(*) - count(data_quality_flag)),
        ('not_null:updated_at', 'error', count(*) - count(updated_at)),
        ('unique:store_id', 'error', (SELECT count(*) FROM (SELECT 1 FROM dimension GROUP BY store_id HAVING count(store_id) > 1))),
        ('between:latitude', 'error', count(*) FILTER (abs(latitude) > 90)),
        ('between:longitude', 'error', count(*) FILTER (abs(longitude) > 180)),
        ('between:match_score', 'error', count(*) FILTER (match_score NOT BETWEEN 0 AND 100)),
        ('accepted:record_status', 'error', count(*) FILTER (record_status NOT IN ('MATCHED', 'GI_ONLY', 'TH_ONLY'))),
        ('accepted:data_quality_flag', 'error', count(*) FILTER (data_quality_flag NOT IN
            ('PERFECT_MATCH', 'HIGH_CONFIDENCE', 'MEDIUM_CONFIDENCE', 'MISSING_IN_TH', 'MISSING_IN_GI'))),
        ('not_null:gi_original_id', 'warn', count(*) FILTER (gi_original_id IS NULL AND record_status <> 'TH_ONLY')),
        ('not_null:th_original_id', 'warn', count(*) FILTER (th_original_id IS NULL AND record_status <> 'GI_ONLY')),
        ('unique:position_name', 'warn',
            (SELECT count(*) FROM (SELECT 1 FROM dimension GROUP BY latitude, longitude, store_name HAVING count(*) > 1)))
    ]) FROM dimension
), measures AS (
    SELECT count(*) FILTER (record_status = 'MATCHED') AS matches, matches / nullif(count(*), 0) AS rate,
           avg(match_score) FILTER (record_status = 'MATCHED') AS score, count(*) FILTER (0 IN (latitude, longitude)) AS zeros
    FROM dimension
), asserted AS (
    SELECT unnest([
        ('minimum_matched_stores', 'warn', matches, matches > 100),
        ('matching_rate_threshold', 'warn', rate, rate > 0.5),
        ('avg_match_score_quality', 'warn', score, score >= 85),
        ('no_zero_coordinates', 'error', zeros, zeros = 0)
    ]) FROM measures
)
FROM ${grade_checks}
