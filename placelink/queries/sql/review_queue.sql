SELECT row_number() OVER (ORDER BY potential_match_score DESC, distance_meters, store_id, candidate_rank) AS queue_position,
       store_id, candidate_rank, unmatched_name, closest_candidate_name, potential_match_score, distance_meters, suggestion
FROM ${unmatched_diagnostics}
