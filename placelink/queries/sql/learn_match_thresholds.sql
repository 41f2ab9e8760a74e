WITH rules AS (FROM range(50, 100) s(min_similarity), range(25, 1001, 25) m(max_meters)),
outcomes AS (
    SELECT rules.*, held_out, is_same::INT AS same,
           ((name_similarity > min_similarity AND distance_meters < max_meters) IS TRUE)::INT AS accepted
    FROM rules LEFT JOIN ${reviewed_pairs} ON true
)
SELECT min_similarity::INT AS min_similarity, max_meters::INT AS max_meters,
    coalesce(2 * sum(same * accepted) FILTER (NOT held_out) / nullif(sum(same + accepted) FILTER (NOT held_out), 0), 0) AS training_f1,
    coalesce(2 * sum(same * accepted) FILTER (held_out) / nullif(sum(same + accepted) FILTER (held_out), 0), 0) AS held_out_f1
FROM outcomes GROUP BY ALL ORDER BY training_f1 DESC, min_similarity DESC, max_meters LIMIT 1
