WITH runs AS (
    SELECT *, if(status = 'SUCCESS', execution_duration_seconds, NULL) AS seconds,
           if(status = 'SUCCESS', rows_affected, NULL) AS size
    FROM (SELECT DISTINCT * FROM transformation_logs)
), compared AS (
    SELECT *, size < lag(size IGNORE NULLS) OVER (
        PARTITION BY database_name, target_name, model_name ORDER BY run_started_at, size
    ) AS shrank FROM runs
)
SELECT database_name, target_name, model_name, date_trunc('week', run_started_at)::DATE AS week_start,
       count(*) AS runs, count(*) FILTER (status <> 'SUCCESS') AS failed_runs, median(seconds) AS median_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (shrank) AS shrinking_runs
FROM compared GROUP BY ALL
