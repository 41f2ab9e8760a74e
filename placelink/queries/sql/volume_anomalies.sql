WITH counts AS (SELECT source, updated_at::DATE AS day, count(*) AS stores FROM ${listed_stores} GROUP BY ALL),
calendar AS (SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts GROUP BY source),
points AS (SELECT source AS series, day, coalesce(stores, 0)::DOUBLE AS value FROM calendar LEFT JOIN counts USING (source, day))
SELECT * RENAME (series AS source) FROM ${flag_anomalies}
