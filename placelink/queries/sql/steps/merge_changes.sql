-- The table `stored` after the classified rows of the table `changes` are applied.
WITH edits AS (FROM changes WHERE change_type LIKE '%_CHANGED')
FROM stored ANTI JOIN edits USING (store_id)
UNION ALL
SELECT s.* REPLACE (
    e.store_name AS store_name, e.latitude AS latitude, e.longitude AS longitude, e.record_status AS record_status,
    e.gi_original_id AS gi_original_id, e.th_original_id AS th_original_id, e.match_score AS match_score,
    e.data_quality_flag AS data_quality_flag, e.change_type AS change_type, e.updated_at AS updated_at
)
FROM stored s JOIN edits e ON s.store_id = e.store_id
UNION ALL
FROM changes WHERE change_type = 'INSERT'
