WITH prepared AS ${first_prepared}, pairs AS ${any_cell_pairs},
near AS (FROM ${score_pairs} WHERE distance_meters < 500),
rules AS (FROM unnest([70, 75, 80, 85, 90, 95]) s(min_similarity), unnest([50, 100, 150, 200, 500]) m(max_meters))
SELECT min_similarity, max_meters, count(distance_meters) AS pairs,
       count(DISTINCT a.node_key) AS gi_rows, count(DISTINCT b.node_key) AS th_rows
FROM rules LEFT JOIN near ON name_similarity > min_similarity AND distance_meters < max_meters GROUP BY ALL
