SELECT source, batch_no, count(*) AS deliveries, count(*) - count(hours) AS undated,
       count(*) FILTER (hours > 24) AS late, avg(hours) AS avg_delay_hours, max(hours) AS max_delay_hours
FROM (
    SELECT *, (epoch_us(run_at) - epoch_us(updated_at)) / 3.6e9 AS hours
    FROM ${valid_deliveries} JOIN ${nightly_runs} USING (batch_no)
) GROUP BY source, batch_no
