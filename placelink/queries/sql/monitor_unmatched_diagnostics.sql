WITH dimension AS ${dated_dimension},
dated AS (SELECT *, updated_at::DATE AS day FROM ${diagnose_dimension} WHERE updated_at IS NOT NULL),
watched(column_name, metrics) AS (
    VALUES ('GI_ONLY', ['row_count']), ('TH_ONLY', ['row_count']), ('name_similarity_score', ['average', 'min', 'max', 'stddev']),
           ('distance_meters', ['average', 'min', 'max']), ('potential_match_score', ['average', 'min', 'max']),
           ('failure_reason', ['missing_count'])
), samples AS (
    SELECT NULL AS source, day, true AS present, failure_reason AS label,
           unnest([dated.source, 'failure_reason', 'name_similarity_score', 'distance_meters', 'potential_match_score'])
               AS column_name,
           unnest([NULL, NULL, name_similarity_score, distance_meters, potential_match_score]) AS number
    FROM dated
    UNION ALL BY NAME
    SELECT column_name, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated))::DATE AS day FROM watched
), points AS (
    SELECT if(metric = 'row_count', 'volume:' || column_name, column_name || ':' || metric) AS series, day, boxed[1] AS value
    FROM ${profile_samples} JOIN watched USING (column_name) WHERE metric IN metrics
)
FROM ${flag_anomalies}
