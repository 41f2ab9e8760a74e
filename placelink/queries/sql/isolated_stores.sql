WITH unmatched AS (SELECT row_number() OVER () AS row_no, * FROM ${unify_stores} WHERE record_status <> 'MATCHED'),
pairs AS (
    SELECT row_no, {latitude: u.latitude, longitude: u.longitude, name_cleaned: ''} AS a,
           {latitude: p.latitude, longitude: p.longitude, name_cleaned: ''} AS b
    FROM unmatched u JOIN ${first_prepared} p ON p.source = if(u.record_status = 'GI_ONLY', 'TH', 'GI')
), nearest AS (
    SELECT row_no, min(distance_meters) AS nearest_meters FROM ${score_pairs} GROUP BY row_no
)
SELECT store_id, record_status AS source, store_name, latitude, longitude,
       'NO_CANDIDATES_IN_RADIUS' AS failure_reason, nearest_meters
FROM unmatched LEFT JOIN nearest USING (row_no) WHERE (nearest_meters < 5000) IS NOT TRUE
