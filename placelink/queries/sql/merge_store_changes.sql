WITH stored AS ${unify_stores}, incoming AS ${final_dimension}, changes AS ${classify_changes} FROM ${merge_changes}
