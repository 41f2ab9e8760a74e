-- The explained candidates of the unmatched stores in the table `dimension`.
WITH candidates AS ${first_prepared} FROM ${explain_candidates}
