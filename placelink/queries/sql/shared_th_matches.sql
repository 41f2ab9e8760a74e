SELECT th_generated_id, th_original_id, count(*) AS gi_store_count,
       coalesce(list(gi_original_id ORDER BY gi_original_id) FILTER (gi_original_id IS NOT NULL), []) AS gi_original_ids,
       max(match_score) AS best_score, min(match_score) AS worst_score
FROM ${best_matches} WHERE th_generated_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
