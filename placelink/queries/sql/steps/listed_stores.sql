-- Both store lists as run 0 finds them.
SELECT 0 AS run_no, TIMESTAMP '2024-04-01' AS run_at, source, id, name, latitude, longitude,
       make_timestamp(epoch_us(updated_at)) AS updated_at
FROM (SELECT 'GI' AS source, * FROM gi_stores UNION ALL BY NAME SELECT 'TH' AS source, * FROM th_stores)
