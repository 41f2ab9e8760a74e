WITH stripped AS (
    SELECT nullif(trim(id, ' '), '') AS id, name, nullif(trim(latitude, ' '), '') AS lat_text,
           nullif(trim(longitude, ' '), '') AS lon_text, nullif(trim(updated_at, ' '), '') AS time_text
    FROM landed_stores
), typed AS (
    SELECT *,
        if(lat_text SIMILAR TO '[+-]?\d+([.,]\d+)?', try_cast(replace(lat_text, ',', '.') AS DOUBLE), NULL) AS latitude,
        if(lon_text SIMILAR TO '[+-]?\d+([.,]\d+)?', try_cast(replace(lon_text, ',', '.') AS DOUBLE), NULL) AS longitude,
        CASE WHEN time_text SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(time_text, '%d/%m/%Y')
             WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
             WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
             THEN try_strptime(time_text[:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(coalesce(
                 60 * try_cast(time_text[20:22] AS INT) + try_cast(time_text[20] || time_text[24:] AS INT), 0
             )) END AS updated_at
    FROM stripped
)
SELECT id, name, latitude, longitude, updated_at,
    CASE WHEN lat_text IS NOT NULL AND latitude IS NULL THEN 'latitude'
         WHEN lon_text IS NOT NULL AND longitude IS NULL THEN 'longitude'
         WHEN time_text IS NOT NULL AND updated_at IS NULL THEN 'updated_at' END AS bad_field
FROM typed
