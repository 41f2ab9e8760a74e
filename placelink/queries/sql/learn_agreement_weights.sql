WITH RECURSIVE patterns AS MATERIALIZED (
    SELECT if(gi_name_hash = th_name_hash, 1, 4 - (name_similarity > 80)::INT - (name_similarity > 90)::INT) AS n,
           least(floor(distance_meters / 50) + 1, 4)::INT AS d, count(*) AS pairs
    FROM ${candidate_pairs} WHERE name_similarity IS NOT NULL GROUP BY ALL
), fits(iteration, n, d, pairs, matches) AS (
    SELECT 1, n, d, pairs, pairs * 0.1e0 * p[n] * p[d] / (0.1e0 * p[n] * p[d] + 0.9e0 * p[5 - n] * p[5 - d])
    FROM patterns, (SELECT [0.7, 0.15, 0.1, 0.05]::DOUBLE[] AS p)
    UNION ALL
    SELECT iteration + 1, n, d, pairs, pairs * m / (m + u) FROM (
        SELECT *, sum(matches) OVER (PARTITION BY n) * sum(matches) OVER (PARTITION BY d) / sum(matches) OVER () AS m,
               sum(pairs - matches) OVER (PARTITION BY n) * sum(pairs - matches) OVER (PARTITION BY d)
                   / sum(pairs - matches) OVER () AS u
        FROM fits WHERE iteration < 20
    )
)
SELECT feature, level, sum(if(level = if(feature = 'name', n, d), matches, 0)) / sum(matches) AS m_probability,
       sum(if(level = if(feature = 'name', n, d), pairs - matches, 0)) / sum(pairs - matches) AS u_probability,
       sum(matches) / sum(pairs) AS match_share
FROM fits, unnest(['name', 'distance']) f(feature), unnest([1, 2, 3, 4]) l(level)
WHERE iteration = 20 GROUP BY feature, level
