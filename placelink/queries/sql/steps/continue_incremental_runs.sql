-- The table `first_version`, and the dimension after each later run of the table `listings` was loaded incrementally.
WITH RECURSIVE appended AS MATERIALIZED ${append_listings},
last_run AS (SELECT count(DISTINCT batch_no) FROM store_feed),
versions AS (
    (FROM first_version)
    UNION ALL
    (WITH stored AS (SELECT * EXCLUDE (run_no) FROM versions),
     tonight AS (SELECT max(run_no) + 1 AS night, max(updated_at) AS mark FROM versions),
     loaded AS (
         SELECT p.* REPLACE (night AS run_no), updated_at > mark AS is_new FROM appended p, tonight WHERE p.run_no <= night
     ),
     pairs AS (WITH prepared AS (FROM loaded) FROM ${same_cell_pairs} WHERE a.is_new OR b.is_new),
     winners AS ${pick_winners},
     incoming AS (WITH prepared AS (FROM loaded WHERE is_new) SELECT * EXCLUDE (run_no) FROM ${assemble_dimension}),
     changes AS ${classify_changes}
     SELECT night, merged.* FROM ${merge_changes} merged, tonight WHERE night <= (FROM last_run))
)
FROM versions
