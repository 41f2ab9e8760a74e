SELECT data_quality_flag, row_number() OVER (PARTITION BY data_quality_flag ORDER BY md5('audit:' || store_id))::INT AS draw_no,
       store_id, count(*) OVER (PARTITION BY data_quality_flag) AS stratum_size
FROM (SELECT DISTINCT data_quality_flag, store_id FROM ${unify_stores} WHERE store_id NOT LIKE '%UNKNOWN')
QUALIFY draw_no <= 50
