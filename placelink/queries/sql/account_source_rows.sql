WITH listings AS ${listed_stores},
outcomes AS (
    SELECT source, CASE WHEN position_status <> 'USABLE' THEN position_status
                        WHEN row_number() OVER (PARTITION BY source, name_hash, geohash_1200m) = 1 THEN 'KEPT'
                        ELSE 'DUPLICATE' END AS outcome, true AS present
    FROM ${describe_listings}
    UNION ALL
    SELECT source, unnest(['KEPT', 'DUPLICATE', 'MISSING', 'ZERO', 'OUT_OF_RANGE']), NULL FROM (VALUES ('GI'), ('TH')) s(source)
)
SELECT source, outcome, count(present) AS row_count,
       count(present) / nullif(sum(count(present)) OVER (PARTITION BY source), 0) AS share
FROM outcomes GROUP BY source, outcome
