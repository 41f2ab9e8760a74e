WITH listings AS ${nightly_states}
SELECT run_no, run_at,
       (SELECT count(*) FROM ${append_prepared_stores} WHERE updated_at <= runs.run_at) AS prepared_rows,
       coalesce(stores, 0) AS dimension_rows, 1::BIGINT AS log_rows
FROM ${nightly_runs} runs
LEFT JOIN (SELECT run_no, count(*) AS stores FROM ${replay_incremental_runs} GROUP BY run_no) USING (run_no)
