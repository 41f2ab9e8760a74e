-- The size of the table `dimension`, its matches, and the checks on which it errs.
SELECT count(*) AS version_rows, count(*) FILTER (record_status = 'MATCHED') AS matches,
       (SELECT count(*) FROM (FROM ${check_dimension} UNION ALL FROM ${check_matches}) WHERE status = 'error')
           AS failed_checks
FROM dimension
