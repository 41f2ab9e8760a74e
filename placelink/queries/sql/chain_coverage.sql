SELECT if(record_status = 'TH_ONLY', th_name_cleaned, gi_name_cleaned) AS chain_name, count(DISTINCT geohash_1200m) AS cells,
       count(*) FILTER (record_status = 'MATCHED') AS matched_rows, count(*) FILTER (record_status = 'GI_ONLY') AS gi_only_rows,
       count(*) FILTER (record_status = 'TH_ONLY') AS th_only_rows, matched_rows / count(*) AS match_rate
FROM ${unify_stores} WHERE chain_name <> '' GROUP BY chain_name HAVING cells >= 5
