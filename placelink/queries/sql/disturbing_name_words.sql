WITH word_sets AS (
    SELECT list_distinct(regexp_extract_all(unmatched_name_cleaned, '[^ ]+')) AS own,
           list_distinct(regexp_extract_all(closest_candidate_name_cleaned, '[^ ]+')) AS other
    FROM ${unmatched_diagnostics} WHERE candidate_rank = 1 AND failure_reason = 'CLOSE_BUT_DIFFERENT_NAME'
), differences AS (
    SELECT [word FOR word IN own || other IF (word IN own) <> (word IN other)] AS words FROM word_sets
)
SELECT word, count(*) AS one_sided_rows, count(*) FILTER (len(words) = 1) AS sole_difference_rows
FROM (SELECT unnest(words) AS word, words FROM differences) GROUP BY word
