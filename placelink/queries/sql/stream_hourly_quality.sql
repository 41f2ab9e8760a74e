WITH listings AS (SELECT * REPLACE (if(source IN ('GI', 'TH'), source, 'OTHER') AS source) FROM ${distinct_deliveries})
SELECT source, date_trunc('hour', updated_at) AS hour_start, count(*) AS deliveries, count(*) - count(id) AS null_ids,
       count(*) - count(nullif(trim(name, ' '), '')) AS missing_names,
       count(*) FILTER (position_status <> 'USABLE') AS unusable_positions
FROM ${describe_listings} GROUP BY ALL
