WITH listings AS ${nightly_states}
SELECT * EXCLUDE (run_no) FROM ${replay_incremental_runs} QUALIFY run_no = max(run_no) OVER ()
