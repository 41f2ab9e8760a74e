-- The rows of the table `incoming` that are missing from the table `stored` or differ from it.
WITH known AS (SELECT store_id, count(*) AS copies, any_value(s) AS was FROM stored s GROUP BY store_id),
labelled AS (
    SELECT i.*, was,
        CASE WHEN copies IS NULL THEN 'INSERT'
             WHEN copies > 1 OR count(*) OVER (PARTITION BY store_id) > 1 THEN 'AMBIGUOUS_KEY'
             WHEN match_score <> was.match_score THEN 'SCORE_CHANGED'
             WHEN record_status <> was.record_status THEN 'STATUS_CHANGED'
             WHEN store_name <> was.store_name THEN 'NAME_CHANGED'
             WHEN latitude <> was.latitude OR longitude <> was.longitude THEN 'LOCATION_CHANGED' END AS label
    FROM incoming i LEFT JOIN known USING (store_id)
)
SELECT * EXCLUDE (was, label)
    REPLACE (label AS change_type, if(label = 'AMBIGUOUS_KEY', NULL, was.updated_at) AS previous_updated_at)
FROM labelled WHERE label IS NOT NULL
