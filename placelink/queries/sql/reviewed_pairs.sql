WITH listings AS ${listed_stores},
latest AS (
    SELECT source, id, name_cleaned, latitude, longitude FROM ${describe_listings} WHERE position_status = 'USABLE'
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY updated_at DESC, name, latitude, longitude) = 1
), verdicts AS (
    SELECT gi_id, th_id, last(is_same ORDER BY reviewed_at, review_id) AS is_same
    FROM match_reviews WHERE is_same IS NOT NULL GROUP BY gi_id, th_id
), pairs AS (
    SELECT verdicts.*, a, b FROM verdicts
    JOIN latest a ON a.source = 'GI' AND a.id = gi_id JOIN latest b ON b.source = 'TH' AND b.id = th_id
)
SELECT * EXCLUDE (a, b), gi_id % 4 = 0 AS held_out FROM ${score_pairs}
