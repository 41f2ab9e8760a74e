WITH stored AS ${unify_stores}, incoming AS ${final_dimension}
SELECT store_id, store_name, latitude, longitude, match_score, record_status, updated_at, change_type, previous_updated_at
FROM ${classify_changes}
