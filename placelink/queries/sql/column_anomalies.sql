WITH profile AS ${column_profile},
calendar AS (
    SELECT source, column_name, metric, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM profile GROUP BY source, column_name, metric
), points AS (
    SELECT [source, column_name, metric] AS series, calendar.*, coalesce(value, if(metric LIKE '%count', 0, NULL)) AS value
    FROM calendar LEFT JOIN profile USING (source, column_name, metric, day)
)
SELECT * EXCLUDE (series) FROM ${flag_anomalies}
