-- Each run yields its merged dimension, on which the next run builds, and the changes that it applied.
WITH RECURSIVE builds AS MATERIALIZED (WITH listings AS ${nightly_states} FROM ${unify_listings}),
outputs AS (
    SELECT unnest([true, false]) AS is_change, * FROM builds WHERE run_no = 0
    UNION ALL
    (WITH stored AS (SELECT * EXCLUDE (is_change, run_no) FROM outputs WHERE NOT is_change),
     tonight AS (SELECT max(run_no) + 1 AS night FROM outputs),
     incoming AS (SELECT b.* EXCLUDE (run_no) FROM builds b JOIN tonight ON run_no = night),
     changes AS ${classify_changes},
     produced AS (
         SELECT true AS is_change, * FROM changes WHERE change_type <> 'AMBIGUOUS_KEY'
         UNION ALL SELECT false, * FROM ${merge_changes}
     )
     SELECT is_change, night, p.* EXCLUDE (is_change) FROM produced p, tonight
     WHERE night <= (SELECT count(DISTINCT batch_no) FROM store_feed))
)
SELECT store_id, store_name, latitude, longitude, gi_original_id, th_original_id, match_score, record_status, change_type,
    updated_at AS valid_from,
    min(updated_at) OVER (PARTITION BY store_id ORDER BY run_no RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to,
    valid_to IS NULL AS is_current
FROM outputs WHERE is_change
