WITH prepared AS ${first_prepared}, pairs AS ${same_cell_pairs}
SELECT a.geohash_1200m AS geohash_1200m, a.name_hash AS gi_name_hash, b.name_hash AS th_name_hash,
       a.original_id AS gi_original_id, b.original_id AS th_original_id, distance_meters, name_similarity
FROM ${score_pairs}
