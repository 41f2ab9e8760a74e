WITH dimension AS ${unify_stores}
SELECT a.store_id AS store_id, candidate_rank, a.record_status AS source, b.original_id AS candidate_id,
       b.name AS candidate_name, distance_meters, name_similarity, match_score AS potential_match_score
FROM ${rank_candidates}
