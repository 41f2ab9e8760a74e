"""Name-only matching with MinHash LSH, for stores without usable coordinates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, SOURCES, MatchConfig
from placelink.functions.geo import USABLE, position_status
from placelink.functions.minhash import band_keys, choose_lsh_params
from placelink.functions.names import jaccard, trigrams
from placelink.operators.joins import Tiles
from placelink.operators.prepare import clean_names, other_source
from placelink.operators.ranking import first_row_per_group
from placelink.operators.sieve import SIEVE_KEYS, BloomFilter
from placelink.runtime import materialize

_NAME_KEY = ["source", "name_cleaned"]
_BUCKET_KEY = ["bucket", "source"]


def find_similar_names(
    stores: DataFrame,
    config: MatchConfig = DEFAULT_CONFIG,
    min_jaccard: float = 0.7,
    recall: float = 0.97,
) -> DataFrame:
    """For each name on a row without a usable position, find the most similar geolocated name in the other source.

    Names with an exact match in the other source skip the search. Other names are compared
    only if they share a MinHash band, which a qualifying pair does with a probability of at least
    ``recall``. The reported trigram ``jaccard`` is exact.
    """
    has_position = position_status() == USABLE
    # Key geolocated names by the opposite source, which is the one that queries them.
    names = materialize(
        clean_names(stores, stop_words=config.stop_words)
        .groupBy(
            F.when(has_position, other_source())
            .otherwise(F.col("source"))
            .alias("source"),
            "name_cleaned",
        )
        .agg(
            F.bool_or(~has_position).alias("sought"),
            F.bool_or(has_position).alias("offered"),
        )
    ).filter("length(name_cleaned) >= 3")
    exact_matches = names.filter("sought AND offered").selectExpr(
        *_NAME_KEY, "name_cleaned AS candidate_name_cleaned", "1D AS jaccard"
    )
    num_bands, hashes_per_band = choose_lsh_params(
        names.count() // len(SOURCES), min_jaccard, recall
    )
    query_names = names.filter("sought AND NOT offered")
    candidate_names = names.filter("offered")

    # Process bands in batches so that the query buckets always fit in a single Bloom filter.
    bands_per_batch = max(SIEVE_KEYS // max(query_names.count(), 1), 1)
    batch_matches = []
    for start in range(0, num_bands, bands_per_batch):
        bucket_keys = band_keys(
            "name_cleaned",
            num_bands,
            hashes_per_band,
            only=slice(start, start + bands_per_batch),
        )
        batch_matches.append(
            materialize(
                _select_most_similar(
                    _find_similar_name_pairs(
                        query_names, candidate_names, bucket_keys, min_jaccard
                    )
                )
            )
        )
    return _select_most_similar(
        reduce(DataFrame.unionByName, batch_matches)
    ).unionByName(exact_matches)


def _find_similar_name_pairs(
    query_names: DataFrame,
    candidate_names: DataFrame,
    bucket_keys: Column,
    min_jaccard: float,
) -> DataFrame:
    """Return name pairs that share an LSH bucket and have a Jaccard similarity of at least ``min_jaccard``."""

    def explode_buckets(names: DataFrame) -> DataFrame:
        return names.select(*_NAME_KEY, bucket_keys.alias("keys")).selectExpr(
            *_NAME_KEY, "explode(keys) AS bucket"
        )

    probes = materialize(explode_buckets(query_names))
    # Few rows lack a position, so the Bloom filter drops nearly all candidate buckets before the shuffle.
    candidates = materialize(
        BloomFilter.of(probes, _BUCKET_KEY).passing(explode_buckets(candidate_names))
    )
    probes = BloomFilter.of(candidates, _BUCKET_KEY).passing(probes)
    # Compute trigrams after the shuffle, because they are much larger than the name itself.
    probes = probes.repartition(*_BUCKET_KEY).withColumn(
        "own", trigrams("name_cleaned")
    )
    candidates = candidates.repartition(*_BUCKET_KEY).withColumn(
        "other", trigrams("name_cleaned")
    )
    pairs = Tiles(
        probes,
        candidates.withColumnRenamed("name_cleaned", "candidate_name_cleaned"),
        _BUCKET_KEY,
    ).join()
    scored_pairs = pairs.select(
        *_NAME_KEY, "candidate_name_cleaned", jaccard("own", "other").alias("jaccard")
    )
    return scored_pairs.filter(F.col("jaccard") >= min_jaccard)


def _select_most_similar(pairs: DataFrame) -> DataFrame:
    return first_row_per_group(
        pairs, _NAME_KEY, [F.desc("jaccard"), "candidate_name_cleaned"]
    )
