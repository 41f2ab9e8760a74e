WITH listings AS ${listed_stores} SELECT * EXCLUDE (run_no) FROM ${unify_listings}
