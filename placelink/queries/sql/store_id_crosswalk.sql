WITH described AS (WITH listings AS ${listed_stores} FROM ${describe_listings} WHERE id IS NOT NULL),
mapped AS (
    SELECT source, id, store_id, bool_or(id IS NOT DISTINCT FROM if(source = 'GI', gi_original_id, th_original_id)) AS is_survivor
    FROM described JOIN ${unify_stores} USING (geohash_1200m)
    WHERE record_status IN ('MATCHED', source || '_ONLY') AND name_hash IS NOT DISTINCT FROM if(source = 'GI', gi_name_hash, th_name_hash)
    GROUP BY ALL
)
SELECT source, id, store_id, is_survivor IS TRUE AS is_survivor
FROM (SELECT DISTINCT source, id FROM described) LEFT JOIN mapped USING (source, id)
