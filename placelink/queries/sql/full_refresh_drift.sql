WITH counts AS (
    SELECT store_id, record_status, store_name, latitude, longitude, match_score,
           count(*) FILTER (NOT rebuilt) AS rows_before, count(*) FILTER (rebuilt) AS rows_after
    FROM (SELECT *, false AS rebuilt FROM ${unify_incremental} UNION ALL SELECT *, true FROM ${final_dimension})
    GROUP BY ALL
)
SELECT *, CASE 0 WHEN sum(rows_after) OVER store THEN 'REMOVED' WHEN sum(rows_before) OVER store THEN 'ADDED'
                 ELSE 'CHANGED' END AS drift
FROM counts WINDOW store AS (PARTITION BY store_id) QUALIFY rows_before <> rows_after
