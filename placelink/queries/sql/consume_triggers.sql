WITH queued AS ${reprocess_triggers},
later AS (
    WITH state AS ${final_state}
    FROM (
        WITH gi_stores AS (SELECT id, name, latitude, longitude, updated_at FROM state WHERE source = 'GI'),
             th_stores AS (SELECT id, name, latitude, longitude, updated_at FROM state WHERE source = 'TH')
        FROM ${reprocess_triggers}
    )
)
SELECT store_id, source, potential_match_score, created_at, TIMESTAMP '2024-04-01 12:00:00' AS consumed_at,
       store_id NOT IN (SELECT store_id FROM ${rematch_triggered}) AS resolved
FROM queued
UNION ALL
SELECT store_id, source, potential_match_score, (SELECT max(run_at) FROM ${nightly_runs}), NULL, NULL
FROM later ANTI JOIN queued USING (store_id)
