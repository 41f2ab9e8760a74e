WITH dated AS (SELECT *, updated_at::DATE AS loaded_on FROM ${dated_dimension}),
runs AS (SELECT unnest(generate_series(min(loaded_on), max(loaded_on), INTERVAL 1 DAY))::DATE AS day FROM dated),
figures AS (
    SELECT day, unnest([
        ('store_name:null_count', count(*) - count(store_name)),
        ('store_name:null_percent', 100 * (count(*) - count(store_name)) / count(*)),
        ('latitude:zero_count', count(*) FILTER (latitude = 0)), ('latitude:min', min(latitude)), ('latitude:max', max(latitude)),
        ('longitude:zero_count', count(*) FILTER (longitude = 0)), ('longitude:min', min(longitude)),
        ('longitude:max', max(longitude))
    ]) AS figure
    FROM runs JOIN dated ON loaded_on <= day GROUP BY day
), points AS (SELECT figure[1] AS series, day, figure[2]::DOUBLE AS value FROM figures)
FROM ${flag_anomalies}
