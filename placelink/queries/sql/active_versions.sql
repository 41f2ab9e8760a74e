WITH judged AS (
    SELECT database_name, version_id, make_timestamp(epoch_us(min(event_at) FILTER (action = 'PASSED'))) AS passed_at,
           bool_or(action = 'PASSED') AND NOT bool_or(action IN ('FAILED', 'ROLLED_BACK')) AS servable
    FROM version_events GROUP BY ALL
), listed AS (
    SELECT database_name, count(*) AS versions, count(*) FILTER (servable) AS servable_versions,
           list(judged ORDER BY passed_at DESC, version_id DESC) FILTER (servable) AS newest
    FROM judged GROUP BY database_name
)
SELECT database_name, newest[1].version_id AS active_version, newest[1].passed_at AS passed_at,
       newest[2].version_id AS rollback_version, versions, servable_versions
FROM listed
