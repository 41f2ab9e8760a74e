-- One row per pair in the table `winners`, and one per row of the table `prepared` that is in none.
WITH leftover AS (
    FROM prepared p WHERE NOT EXISTS (
        FROM (SELECT unnest([a, b]) AS s FROM winners)
        WHERE s.run_no = p.run_no AND s.source = p.source AND s.generated_id = p.generated_id
    )
), records AS (
    SELECT 'MATCHED' AS record_status, a AS own, * FROM winners
    UNION ALL BY NAME SELECT 'GI_ONLY' AS record_status, p AS own, p AS a FROM leftover p WHERE source = 'GI'
    UNION ALL BY NAME SELECT 'TH_ONLY' AS record_status, p AS own, p AS b FROM leftover p WHERE source = 'TH'
)
SELECT own.run_no AS run_no,
    if(record_status = 'MATCHED', coalesce(a.generated_id || '_' || b.generated_id, 'UNKNOWN'),
       own.source || '_' || coalesce(own.generated_id, 'UNKNOWN')) AS store_id,
    own.name AS store_name, own.latitude AS latitude, own.longitude AS longitude,
    if(record_status = 'MATCHED', b.longitude, NULL) AS closest_lon,
    if(record_status = 'MATCHED', b.latitude, NULL) AS closest_lat,
    a.name_cleaned AS gi_name_cleaned, b.name_cleaned AS th_name_cleaned,
    b.name_hash AS th_name_hash, a.name_hash AS gi_name_hash, distance_meters,
    a.original_id AS gi_original_id, b.original_id AS th_original_id,
    name_similarity, coalesce(match_score, 0) AS match_score, record_status,
    own.geohash_1200m AS geohash_1200m, own.geohash_150m AS geohash_150m,
    coalesce(
        MAP {100: 'PERFECT_MATCH', 95: 'HIGH_CONFIDENCE', 85: 'MEDIUM_CONFIDENCE'}[records.match_score::INT],
        MAP {'GI': 'MISSING_IN_TH', 'TH': 'MISSING_IN_GI'}[own.source]
    ) AS data_quality_flag,
    greatest(a.updated_at, b.updated_at) AS updated_at,
    'INITIAL_LOAD' AS change_type, NULL::TIMESTAMP AS previous_updated_at
FROM records
