SELECT source, id, count(*) AS row_count, count(DISTINCT (name, latitude, longitude)) AS variants,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM ${listed_stores} WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
