-- The table `built` after the stores of the table `queued` were matched again among the table `candidates`.
WITH gained AS (
    WITH prepared AS (SELECT *, source || '_' || generated_id AS single_id FROM candidates WHERE generated_id IS NOT NULL),
    pairs AS (
        FROM ${any_cell_pairs}
        WHERE a.single_id IN (SELECT store_id FROM built) AND (a.single_id IN (FROM queued) OR b.single_id IN (FROM queued))
    ), winners AS ${pick_winners}
    SELECT * EXCLUDE (run_no) REPLACE ('INSERT' AS change_type, TIMESTAMP '2024-04-01 12:00:00' AS updated_at)
    FROM ${assemble_dimension} WHERE record_status = 'MATCHED'
)
FROM built WHERE store_id NOT IN (SELECT unnest(['GI_' || store_id[:32], 'TH_' || store_id[34:]]) FROM gained)
UNION ALL
FROM gained
