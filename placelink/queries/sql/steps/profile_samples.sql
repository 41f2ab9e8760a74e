-- Every metric of the table `samples` per source, day and column. A row without `present` stands for an empty day.
UNPIVOT (
    SELECT source, day, column_name,
        [count(present)::DOUBLE] AS row_count,
        [count(present) FILTER (number IS NULL AND label IS NULL)::DOUBLE] AS null_count,
        [100 * null_count[1] / nullif(count(present), 0)] AS null_percent,
        [count(present) FILTER (coalesce(trim(label, ' '), '') = '')::DOUBLE] AS missing_count,
        [100 * missing_count[1] / nullif(count(present), 0)] AS missing_percent,
        [count(present) FILTER (number = 0)::DOUBLE] AS zero_count,
        [min(number)] AS "min", [max(number)] AS "max", [avg(number)] AS average, [stddev_samp(number)] AS "stddev"
    FROM (SELECT * REPLACE (if(isfinite(number), number::DOUBLE, NULL) AS number) FROM samples)
    GROUP BY source, day, column_name
) ON COLUMNS(* EXCLUDE (source, day, column_name)) INTO NAME metric VALUE boxed
