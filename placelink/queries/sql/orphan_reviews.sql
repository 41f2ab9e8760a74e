FROM (
    SELECT review_id, gi_id, th_id, NOT EXISTS (FROM gi_stores WHERE id = gi_id) AS gi_missing,
           NOT EXISTS (FROM th_stores WHERE id = th_id) AS th_missing
    FROM match_reviews
) WHERE gi_missing OR th_missing
