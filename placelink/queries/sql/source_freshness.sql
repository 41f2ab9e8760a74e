SELECT source, max(updated_at) AS newest_at, (epoch_us(TIMESTAMP '2024-04-01') - epoch_us(newest_at)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (VALUES ('GI'), ('TH')) sources(source) LEFT JOIN ${listed_stores} USING (source) GROUP BY source
