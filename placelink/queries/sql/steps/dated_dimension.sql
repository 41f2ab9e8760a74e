-- The dimension with the times at which the sources loaded its rows.
WITH listings AS (SELECT * REPLACE (updated_at AS run_at) FROM ${listed_stores}) FROM ${unify_listings}
