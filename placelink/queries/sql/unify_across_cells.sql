WITH prepared AS ${first_prepared}, pairs AS ${any_cell_pairs}, winners AS ${pick_winners}
SELECT * EXCLUDE (run_no) FROM ${assemble_dimension}
