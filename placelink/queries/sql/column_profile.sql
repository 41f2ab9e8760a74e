WITH samples AS (
    SELECT source, updated_at::DATE AS day, true AS present, unnest(['name', 'latitude', 'longitude']) AS column_name,
           unnest([name, NULL, NULL]) AS label, unnest([NULL, latitude, longitude]) AS number
    FROM ${listed_stores}
)
SELECT source, day, column_name, metric, boxed[1] AS value FROM ${profile_samples}
WHERE metric LIKE 'null%' OR metric <> 'row_count' AND (column_name = 'name') = (metric LIKE 'missing%')
