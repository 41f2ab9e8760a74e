WITH listings AS ${listed_stores} SELECT source, id, name, name_cleaned, name_hash FROM ${describe_listings}
