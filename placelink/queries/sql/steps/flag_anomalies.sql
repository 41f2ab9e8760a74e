-- Judges each day of the table `points` against the 14 days before it in its series.
WITH compared AS (
    SELECT *, if(value IS NOT NULL AND count(value) OVER earlier >= 7, avg(value) OVER earlier, NULL) AS baseline_mean,
           stddev_samp(value) OVER earlier AS spread
    FROM points WINDOW earlier AS (PARTITION BY series ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
), measured AS (
    SELECT *, if(abs(value - baseline_mean) < 1e-9, 0, value - baseline_mean) AS gap FROM compared
)
SELECT * EXCLUDE (spread, gap), if(spread < 1e-9, NULL, gap / spread) AS z_score,
       coalesce(abs(z_score) > 3, gap <> 0, false) AS is_anomaly
FROM measured
