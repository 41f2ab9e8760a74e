SELECT latitude, longitude, geohash_1200m, count(*) FILTER (source = 'GI') AS gi_rows,
       count(*) FILTER (source = 'TH') AS th_rows, count(DISTINCT name_cleaned) AS distinct_names,
       count(*) >= 20 AS is_placeholder
FROM ${first_prepared} GROUP BY ALL HAVING count(*) >= 3
