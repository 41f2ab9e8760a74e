WITH outcomes AS (
    SELECT min_score, is_same, (match_score >= min_score) IS TRUE AS accepted
    FROM (VALUES (85), (95), (100)) tiers(min_score) LEFT JOIN ${reviewed_pairs} ON true
)
SELECT min_score,
    count(*) FILTER (accepted AND is_same) AS true_positives, count(*) FILTER (accepted AND NOT is_same) AS false_positives,
    count(*) FILTER (NOT accepted AND is_same) AS false_negatives, count(*) FILTER (NOT accepted AND NOT is_same) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif(true_positives + false_negatives, 0) AS recall,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
FROM outcomes GROUP BY min_score
