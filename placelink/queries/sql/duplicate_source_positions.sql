SELECT source, latitude, longitude, name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, max(id) AS highest_id
FROM ${listed_stores} GROUP BY ALL HAVING count(*) > 1
