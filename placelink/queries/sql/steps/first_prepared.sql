-- The prepared rows of run 0.
WITH listings AS ${listed_stores} FROM ${prepare_listings}
