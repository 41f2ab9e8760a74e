SELECT coalesce(len(area), 0)::INT AS area_level, coalesce(area, '') AS area, * EXCLUDE (area) FROM (
    SELECT coalesce(six, four, two) AS area, count(*) FILTER (record_status = 'MATCHED') AS matched_rows,
           count(*) FILTER (record_status = 'GI_ONLY') AS gi_only_rows, count(*) FILTER (record_status = 'TH_ONLY') AS th_only_rows,
           matched_rows / nullif(count(*), 0) AS match_rate, avg(nullif(match_score, 0)) AS avg_match_score
    FROM (SELECT *, geohash_1200m[:2] AS two, geohash_1200m[:4] AS four, geohash_1200m AS six FROM ${unify_stores})
    GROUP BY ROLLUP (two, four, six)
)
