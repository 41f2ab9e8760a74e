WITH revised AS (WITH prepared AS ${first_prepared}, pairs AS ${any_cell_pairs} FROM ${pick_winners})
FROM ${compare_winners}
