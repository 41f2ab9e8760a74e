WITH traces AS (
    SELECT database_name, invocation_id, unnest(['LOGGED', 'LOGGED ' || status]) AS step, created_at AS seen_at
    FROM transformation_logs
    UNION ALL SELECT database_name, invocation_id, 'EVENT ' || action, event_at FROM version_events
), runs AS (
    SELECT database_name, invocation_id,
        CASE WHEN NOT bool_or(step = 'LOGGED') THEN 'NOT_LOGGED'
             WHEN NOT bool_or(step = 'LOGGED SUCCESS') THEN 'RUN_FAILED'
             WHEN NOT bool_or(step = 'EVENT WRITTEN') THEN 'NOT_REGISTERED'
             WHEN NOT bool_or(step IN ('EVENT PASSED', 'EVENT FAILED')) THEN 'NOT_AUDITED' END AS problem,
        make_timestamp(epoch_us(max(seen_at))) AS last_seen_at
    FROM traces WHERE invocation_id IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (
    FROM runs later WHERE later.problem IS NULL AND later.database_name = r.database_name AND later.last_seen_at > r.last_seen_at
) AS superseded
FROM runs r WHERE problem IS NOT NULL
