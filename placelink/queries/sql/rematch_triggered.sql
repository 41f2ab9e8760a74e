WITH built AS ${unify_stores}, candidates AS ${first_prepared}, queued AS (SELECT store_id FROM ${reprocess_triggers})
FROM ${rematch_queued}
