WITH prepared AS ${first_prepared}, verdicts AS (SELECT gi_id, th_id, is_same FROM ${reviewed_pairs}),
pairs AS (
    FROM ${same_cell_pairs}
    UNION ALL
    SELECT a, b FROM verdicts JOIN prepared a ON a.original_id = gi_id JOIN prepared b ON b.original_id = th_id
    WHERE is_same AND a.source = 'GI' AND b.source = 'TH'
)
SELECT a.generated_id AS gi_generated_id, b.generated_id AS th_generated_id, a.original_id AS gi_original_id,
       b.original_id AS th_original_id, distance_meters, match_score, if(is_same, 'REVIEW', 'RULE') AS decided_by
FROM ${score_pairs} LEFT JOIN verdicts ON gi_id = a.original_id AND th_id = b.original_id
WHERE coalesce(is_same, match_score > 80)
QUALIFY row_number() OVER (
    PARTITION BY a.generated_id
    ORDER BY is_same, match_score DESC, distance_meters, b.generated_id, b.name_hash, a.name_hash, b.geohash_1200m, a.geohash_1200m
) = 1
