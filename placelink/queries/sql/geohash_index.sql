WITH listings AS ${listed_stores}
SELECT source, id, latitude, longitude, position_status, geohash_1200m, geohash_150m FROM ${describe_listings}
