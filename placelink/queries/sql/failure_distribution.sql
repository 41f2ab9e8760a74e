SELECT failure_reason, count(*) AS stores, count(*) / sum(count(*)) OVER () AS share
FROM ${unmatched_diagnostics} WHERE candidate_rank = 1 GROUP BY failure_reason
