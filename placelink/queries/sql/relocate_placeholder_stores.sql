WITH placeholders AS (FROM ${coordinate_pileups} WHERE is_placeholder),
unique_names AS (
    FROM ${first_prepared} WHERE name_cleaned <> '' QUALIFY count(*) OVER (PARTITION BY source, name_cleaned) = 1
), parked AS (FROM unique_names SEMI JOIN placeholders USING (latitude, longitude)),
placed AS (FROM unique_names ANTI JOIN placeholders USING (latitude, longitude))
SELECT a.source, a.original_id, a.name, a.latitude, a.longitude, b.original_id AS counterpart_id,
       b.latitude AS proposed_latitude, b.longitude AS proposed_longitude
FROM parked a JOIN placed b USING (name_cleaned)
