SELECT * EXCLUDE (run_no, node_key, group_rows) FROM ${first_prepared}
