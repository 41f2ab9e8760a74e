WITH prepared AS ${first_prepared}, pairs AS ${same_cell_pairs}, winners AS (FROM ${pick_winners} WHERE match_score > 90)
SELECT * EXCLUDE (run_no) FROM ${assemble_dimension}
