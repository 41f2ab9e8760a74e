WITH built AS (
    SELECT 'gi_prepared' AS table_name, 'raw' AS layer, count(*) AS row_count FROM ${prepare_stores} WHERE source = 'GI'
    UNION ALL SELECT 'th_prepared', 'raw', count(*) FROM ${prepare_stores} WHERE source = 'TH'
    UNION ALL SELECT 'stores_unified', 'staging', count(*) FROM ${unify_stores}
    UNION ALL SELECT 'matched_stores', 'gold', count(*) FROM ${matched_stores}
    UNION ALL SELECT 'unmatched_diagnostics', 'gold', count(*) FROM ${unmatched_diagnostics}
), results AS (
    SELECT 'stores_unified' AS table_name, status FROM ${check_unified_stores}
    UNION ALL SELECT 'matched_stores', status FROM ${check_matched_stores}
    UNION ALL SELECT 'unmatched_diagnostics', status FROM ${check_unmatched_diagnostics}
)
SELECT built.*, count(*) FILTER (status = 'pass') AS checks_passed, count(*) FILTER (status = 'warn') AS checks_warned,
       count(*) FILTER (status = 'error') AS checks_failed
FROM built LEFT JOIN results USING (table_name) GROUP BY ALL
