WITH dimension AS ${unify_stores} FROM ${check_matches}
