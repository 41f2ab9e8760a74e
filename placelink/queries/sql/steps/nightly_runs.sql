-- Run 0, and one later run per batch of the feed.
SELECT batch_no, (row_number() OVER (ORDER BY batch_no NULLS FIRST) - 1)::INT AS run_no,
       TIMESTAMP '2024-04-01' + to_days(run_no) AS run_at
FROM (SELECT batch_no FROM store_feed UNION SELECT NULL)
