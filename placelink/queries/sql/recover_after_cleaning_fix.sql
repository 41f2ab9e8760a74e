WITH described AS (WITH listings AS ${listed_stores} FROM ${describe_listings} WHERE position_status = 'USABLE'),
fixed AS (
    SELECT * REPLACE (upper(trim(array_to_string([
        if(word IN stop_words OR word IN ('ETS', 'STE', 'Sarl', 'sas', 'Socit'), '', word)
        FOR word IN regexp_split_to_array(regexp_replace(name, '[^A-Za-z0-9 ]', '', 'g'), ' +')
    ], ' '))) AS name_cleaned) FROM described
), targeted AS (
    WITH spellings AS (SELECT DISTINCT name AS spelling, name_cleaned AS cleaned FROM fixed),
    built AS ${unify_stores},
    candidates AS (SELECT p.* REPLACE (cleaned AS name_cleaned) FROM ${first_prepared} p LEFT JOIN spellings ON name = spelling),
    dimension AS (
        SELECT built.* REPLACE (cleaned AS gi_name_cleaned, cleaned AS th_name_cleaned)
        FROM built LEFT JOIN spellings ON store_name = spelling
    ), queued AS (SELECT a.store_id AS store_id FROM ${rank_among_candidates} WHERE match_score > 70)
    FROM ${rematch_queued}
), rebuilt AS (
    WITH prepared AS (
        SELECT * REPLACE (md5(name_cleaned) AS name_hash, TIMESTAMP '2024-04-01 12:00:00' AS updated_at),
               md5(id::VARCHAR || geohash_150m) AS generated_id, id AS original_id
        FROM fixed QUALIFY row_number() OVER (
            PARTITION BY source, name_cleaned, geohash_1200m
            ORDER BY id DESC, abs(latitude) + abs(longitude) DESC, name, latitude, longitude
        ) = 1
    ), pairs AS ${any_cell_pairs}, winners AS ${pick_winners}
    FROM ${assemble_dimension}
)
SELECT mode, store_id, store_name, latitude, longitude, gi_original_id, th_original_id, distance_meters, name_similarity,
       match_score, record_status, change_type, updated_at
FROM (SELECT 'TARGETED' AS mode, * FROM targeted UNION ALL BY NAME SELECT 'FULL_REFRESH' AS mode, * FROM rebuilt)
