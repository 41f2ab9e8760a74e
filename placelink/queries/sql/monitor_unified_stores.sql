WITH dated AS (SELECT *, updated_at::DATE AS day FROM ${dated_dimension} WHERE updated_at IS NOT NULL),
watched(column_name, metrics) AS (
    VALUES ('MATCHED', ['row_count']), ('GI_ONLY', ['row_count']), ('TH_ONLY', ['row_count']),
           ('match_score', ['average', 'min', 'max', 'zero_count']), ('distance_meters', ['average', 'max', 'stddev']),
           ('record_status', ['missing_count', 'missing_percent']), ('data_quality_flag', ['missing_count']),
           ('updated_at', ['null_count'])
), samples AS (
    SELECT NULL AS source, day, true AS present,
           unnest([record_status, 'record_status', 'data_quality_flag', 'updated_at']) AS column_name,
           unnest([NULL, record_status, data_quality_flag, updated_at::VARCHAR]) AS label
    FROM dated
    UNION ALL BY NAME
    SELECT day, true AS present, unnest(['match_score', 'distance_meters']) AS column_name,
           unnest([match_score, distance_meters]) AS number
    FROM dated WHERE record_status = 'MATCHED'
    UNION ALL BY NAME
    SELECT column_name, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated))::DATE AS day FROM watched
), points AS (
    SELECT if(metric = 'row_count', 'volume:' || column_name, column_name || ':' || metric) AS series, day, boxed[1] AS value
    FROM ${profile_samples} JOIN watched USING (column_name) WHERE metric IN metrics
)
FROM ${flag_anomalies}
