WITH rebuilt AS ${final_dimension},
offers AS (
    (WITH built AS ${unify_stores}, dimension AS ${screen_dimension} SELECT 1 AS step_no, * FROM ${audit_dimension})
    UNION ALL (WITH dimension AS (FROM rebuilt) SELECT 2, * FROM ${audit_dimension})
    UNION ALL (WITH built AS (FROM rebuilt), dimension AS ${screen_dimension} SELECT 3, * FROM ${audit_dimension})
    UNION ALL SELECT 4, NULL, NULL, NULL
), served AS (
    SELECT *, list(step_no) FILTER (failed_checks = 0) OVER (ORDER BY step_no) AS passed,
           coalesce(if(step_no = 4, passed[-2], NULL), passed[-1]) AS active_version
    FROM offers
)
SELECT s.step_no, if(s.step_no = 4, 'ROLLBACK', 'OFFER') AS action, s.version_rows, s.failed_checks, active_version,
       coalesce(active.matches, 0) AS served_rows
FROM served s LEFT JOIN offers active ON active.step_no = active_version
