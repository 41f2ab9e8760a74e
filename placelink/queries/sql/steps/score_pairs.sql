-- Adds distance, similarity and score to the table `pairs` of stores `a` and `b`.
SELECT *,
    2 * 6371008.8::DOUBLE * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_meters,
    floor(100 * jaro_winkler_similarity(a.name_cleaned, b.name_cleaned) + 1e-9)::INT AS name_similarity,
    greatest(
        if(a.name_cleaned = b.name_cleaned AND distance_meters < 50, 100, NULL),
        if(name_similarity > 90 AND distance_meters < 100, 95, NULL),
        if(name_similarity > 80 AND distance_meters < 150, 85, NULL),
        0.6 * name_similarity
    )::DOUBLE AS match_score
FROM pairs
