-- A whole build of the dimension for each run in the table `listings`.
WITH prepared AS ${prepare_listings}, pairs AS ${same_cell_pairs}, winners AS ${pick_winners}
FROM ${assemble_dimension}
