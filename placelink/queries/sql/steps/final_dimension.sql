-- The dimension rebuilt after the whole feed.
WITH listings AS ${final_state} SELECT * EXCLUDE (run_no) FROM ${unify_listings}
