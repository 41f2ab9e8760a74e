WITH listings AS ${nightly_states} SELECT * EXCLUDE (run_no, node_key, group_rows) FROM ${append_listings}
