WITH requests AS (SELECT source, id AS original_id FROM ${stream_latest_stores} WHERE marked_for_deletion),
marked AS MATERIALIZED (
    SELECT *, EXISTS (
        FROM requests WHERE original_id = if(source = 'GI', d.gi_original_id, d.th_original_id)
    ) AS is_removed FROM ${unify_incremental} d
), remaining AS (
    SELECT 0 AS run_no, * FROM ${append_prepared_stores} ANTI JOIN requests USING (source, original_id)
    WHERE generated_id IS NOT NULL
), orphaned AS (
    SELECT single_id FROM (
        SELECT is_removed, unnest(
            if(record_status = 'MATCHED', ['GI_' || store_id[:32], 'TH_' || store_id[34:]], [store_id])
        ) AS single_id FROM marked
    ) GROUP BY single_id HAVING bool_and(is_removed)
), orphans AS (FROM remaining WHERE source || '_' || generated_id IN (FROM orphaned)),
pairs AS (
    WITH prepared AS (FROM orphans WHERE source = 'GI' UNION ALL FROM remaining WHERE source = 'TH') FROM ${same_cell_pairs}
), winners AS ${pick_winners}
SELECT * EXCLUDE (is_removed) FROM marked WHERE NOT is_removed AND store_id NOT IN (SELECT 'TH_' || b.generated_id FROM winners)
UNION ALL (
    WITH prepared AS (FROM orphans)
    SELECT * EXCLUDE (run_no) REPLACE ('INSERT' AS change_type, ${maintenance_time} AS updated_at) FROM ${assemble_dimension}
)
