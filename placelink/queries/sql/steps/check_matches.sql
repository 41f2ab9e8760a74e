-- The declared checks on the matched rows of the table `dimension`.
WITH matches AS (FROM dimension WHERE record_status = 'MATCHED'),
counted AS (
    SELECT unnest([
        ('not_null:store_id', 'error', count(*) - count(store_id)),
        ('not_null:store_name', 'error', count(*) - count(store_name)),
        ('not_null:latitude', 'error', count(*) - count(latitude)),
        ('not_null:longitude', 'error', count(*) - count(longitude)),
        ('unique:store_id', 'error', (SELECT count(*) FROM (SELECT 1 FROM matches GROUP BY store_id HAVING count(store_id) > 1))),
        ('between:latitude', 'error', count(*) FILTER (abs(latitude) > 90)),
        ('between:longitude', 'error', count(*) FILTER (abs(longitude) > 180))
    ]) FROM matches
), measures AS (
    SELECT count(*) AS stores, count(*) FILTER (0 IN (latitude, longitude)) AS zeros,
           count(*) FILTER (store_name = 'TO DELETE') AS marked
    FROM matches
), asserted AS (
    SELECT unnest([
        ('only_matched_records', 'error', stores, stores > 0),
        ('no_zero_coordinates_matched', 'error', zeros, zeros = 0),
        ('no_invalid_name_in_poi_matched', 'error', marked, marked = 0)
    ]) FROM measures
)
FROM ${grade_checks}
