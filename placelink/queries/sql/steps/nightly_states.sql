-- Both store lists as each run finds them.
WITH runs AS ${nightly_runs},
delivered AS (
    SELECT run_no, run_at, d.* EXCLUDE (batch_no)
    FROM runs JOIN ${valid_deliveries} d ON d.batch_no <= runs.batch_no
    QUALIFY row_number() OVER (PARTITION BY run_no, source, id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC) = 1
)
SELECT runs.run_no, runs.run_at, s.* EXCLUDE (run_no, run_at)
FROM runs, ${listed_stores} s
WHERE NOT EXISTS (FROM delivered d WHERE d.run_no = runs.run_no AND d.source = s.source AND d.id = s.id)
UNION ALL BY NAME
FROM delivered
