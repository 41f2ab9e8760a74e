WITH prepared AS ${first_prepared}, pairs AS ${same_cell_pairs}
SELECT a.generated_id AS gi_generated_id, b.generated_id AS th_generated_id,
       a.original_id AS gi_original_id, b.original_id AS th_original_id, a.name AS gi_name, b.name AS th_name,
       distance_meters, name_similarity, match_score
FROM ${pick_winners}
