-- The three nearest prepared stores `b` of each unmatched store `a` in the table `dimension`.
WITH candidates AS ${first_prepared} FROM ${rank_among_candidates}
