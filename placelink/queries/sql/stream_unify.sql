WITH listings AS (
    FROM ${listed_stores} UNION ALL BY NAME FROM ${valid_deliveries} JOIN ${nightly_runs} USING (batch_no)
)
SELECT * EXCLUDE (run_no) FROM ${replay_incremental_runs} QUALIFY run_no = max(run_no) OVER ()
