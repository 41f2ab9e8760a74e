FROM (
    SELECT matched_rows + gi_only_rows + th_only_rows AS dimension_rows, * EXCLUDE (area_level, area)
    FROM ${match_rate_by_area} WHERE area_level = 0
), (
    SELECT count(DISTINCT store_id) AS diagnosed_stores,
           count(*) FILTER (candidate_rank = 1 AND potential_match_score < 50) / nullif(diagnosed_stores, 0)
               AS poor_candidate_share
    FROM ${nearest_candidates}
)
