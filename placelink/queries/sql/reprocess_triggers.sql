SELECT *, row_number() OVER (ORDER BY potential_match_score DESC, store_id) AS priority,
       TIMESTAMP '2024-04-01' AS created_at, NULL::TIMESTAMP AS consumed_at
FROM (SELECT store_id, source, max(potential_match_score) AS potential_match_score FROM ${nearest_candidates} GROUP BY ALL)
WHERE potential_match_score > 70
