WITH judged AS (
    SELECT 'stores_unified' AS table_name, *, day = max(day) OVER () AS is_last FROM ${monitor_unified_stores}
    UNION ALL SELECT 'stores_unified', *, day = max(day) OVER () FROM ${monitor_run_metrics}
    UNION ALL SELECT 'unmatched_diagnostics', *, day = max(day) OVER () FROM ${monitor_unmatched_diagnostics}
), anomaly_tests AS (
    SELECT table_name, if(series LIKE 'volume:%', series, 'anomaly:' || split_part(series, ':', 1)) AS check_name,
           if(series LIKE 'volume:%' AND table_name = 'unmatched_diagnostics', 'warn', 'error') AS severity,
           (count(*) FILTER (is_anomaly))::DOUBLE AS observed, count(*) FILTER (is_anomaly AND is_last) AS failures
    FROM judged GROUP BY ALL
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM anomaly_tests
UNION ALL BY NAME SELECT 'stores_unified' AS table_name, * FROM ${check_unified_stores}
UNION ALL BY NAME SELECT 'matched_stores' AS table_name, * FROM ${check_matched_stores}
UNION ALL BY NAME SELECT 'unmatched_diagnostics' AS table_name, * FROM ${check_unmatched_diagnostics}
