WITH modes AS (
    SELECT max_share_percent, if(triggered_share > max_share_percent / 100, 'FULL_REFRESH', 'TARGETED') AS mode
    FROM ${full_refresh_needed}, (VALUES (5), (10)) limits(max_share_percent)
), statuses AS (
    SELECT 'BEFORE' AS stage, record_status FROM ${unify_stores}
    UNION ALL SELECT 'FULL_REFRESH', record_status FROM ${unify_across_cells}
    UNION ALL SELECT 'TARGETED', record_status FROM ${rematch_triggered}
    UNION ALL SELECT NULL, unnest(['MATCHED', 'GI_ONLY', 'TH_ONLY'])
)
SELECT max_share_percent, record_status, mode,
       count(*) FILTER (stage = 'BEFORE') AS rows_before, count(*) FILTER (stage = mode) AS rows_after
FROM modes, statuses GROUP BY max_share_percent, record_status, mode
