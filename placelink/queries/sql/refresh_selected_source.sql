WITH refreshed AS (
    WITH listings AS (SELECT * REPLACE (0 AS run_no, ${maintenance_time} AS run_at) FROM ${final_state} WHERE source = 'TH')
    FROM ${prepare_listings}
), stored AS ${unify_stores},
pairs AS (WITH prepared AS (FROM ${first_prepared} WHERE source = 'GI' UNION ALL FROM refreshed) FROM ${same_cell_pairs}),
winners AS ${pick_winners},
incoming AS (WITH prepared AS (FROM refreshed) SELECT * EXCLUDE (run_no) FROM ${assemble_dimension}),
changes AS ${classify_changes}
FROM ${merge_changes}
