-- Adds the cleaned name, its hash, the position's status and its cells to the table `listings`.
WITH split AS (
    SELECT *,
        -- French legal forms, then articles and prepositions.
        string_split('SAS SARL SA EURL SNC SASU EI EARL GIE SCI SCP SEL SELARL LE LA LES DU DE DES AU AUX CHEZ', ' ')
            AS stop_words,
        regexp_split_to_array(regexp_replace(name, '[^A-Za-z0-9 ]', '', 'g'), ' +') AS name_words,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'MISSING'
             WHEN latitude = 0 OR longitude = 0 THEN 'ZERO'
             WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 'USABLE'
             ELSE 'OUT_OF_RANGE' END AS position_status,
        if(position_status = 'USABLE', least(floor((longitude + 180) / 360 * 262144), 262143)::BIGINT, NULL) AS x,
        if(position_status = 'USABLE', least(floor((latitude + 90) / 180 * 131072), 131071)::BIGINT, NULL) AS y
    FROM listings
), joined AS (
    SELECT *,
        upper(trim(array_to_string([if(word IN stop_words, '', word) FOR word IN name_words], ' '))) AS name_cleaned,
        list_sum([(((x >> i) & 1) << (2 * i)) + (((y >> i) & 1) << (2 * i + 1)) FOR i IN range(18)])::BIGINT AS bits
    FROM split
)
SELECT * EXCLUDE (name_words, x, y, bits), md5(name_cleaned) AS name_hash,
    if(bits IS NULL, NULL, array_to_string(
        ['0123456789bcdefghjkmnpqrstuvwxyz'[((bits >> (30 - 5 * i)) & 31) + 1] FOR i IN range(7)], ''
    )) AS geohash_150m,
    geohash_150m[:6] AS geohash_1200m
FROM joined
