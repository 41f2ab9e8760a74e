-- The isotonic fit at a score is the greatest, over all starts up to it, of the least mean over all ends from it on.
WITH scores AS (
    SELECT match_score, count(*) AS pairs, count(*) FILTER (is_same) AS same_pairs
    FROM ${reviewed_pairs} WHERE NOT held_out AND match_score IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT low.match_score AS low_score, high.match_score AS high_score,
           sum(high.same_pairs) OVER so_far / sum(high.pairs) OVER so_far AS mean
    FROM scores low JOIN scores high ON high.match_score >= low.match_score
    WINDOW so_far AS (PARTITION BY low.match_score ORDER BY high.match_score)
)
SELECT match_score, pairs, same_pairs, max(least_mean) AS probability FROM (
    SELECT scores.*, low_score, min(mean) AS least_mean
    FROM scores JOIN spans ON match_score BETWEEN low_score AND high_score GROUP BY ALL
) GROUP BY ALL
