WITH prepared AS (
    WITH listings AS (SELECT * EXCLUDE (name_cleaned, name_hash, geohash_1200m, geohash_150m) FROM ${first_prepared}),
    folded AS (
        SELECT *, regexp_replace(regexp_replace(strip_accents(name), '[-\t\x{A0}]', ' ', 'g'), '[^A-Za-z0-9 ]', '', 'g') AS plain
        FROM ${describe_listings}
    )
    SELECT * EXCLUDE (stop_words, plain) REPLACE (
        if(name IS NULL, NULL, coalesce(
            array_to_string([word FOR word IN regexp_extract_all(upper(plain), '[^ ]+') IF word NOT IN stop_words], ' '), ''
        )) AS name_cleaned
    ) FROM folded
), revised AS (
    WITH pairs AS ${same_cell_pairs} FROM ${pick_winners}
)
FROM ${compare_winners}
