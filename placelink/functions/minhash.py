"""MinHash LSH band keys (Broder 1997). Names with similar trigram sets are likely to share a key."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

# Approximate Jaccard index of unrelated names that share a common word, such as the business type.
_BASELINE_JACCARD = 1 / 3

# Roughly one in this many names shares such a word with a given name.
_NAMES_PER_WORD = 100


def choose_lsh_params(
    num_names: int, min_jaccard: float, recall: float
) -> tuple[int, int]:
    """Return the band count and hashes per band needed to achieve ``recall`` at or above ``min_jaccard``.

    Hashes per band grow logarithmically with ``num_names`` to keep false positives per name low.
    """
    hashes_per_band = max(
        2,
        math.ceil(math.log(max(num_names, 1) / _NAMES_PER_WORD, 1 / _BASELINE_JACCARD)),
    )
    return (
        math.ceil(-math.log(1 - recall) / min_jaccard**hashes_per_band),
        hashes_per_band,
    )


def band_keys(
    name: Column | str,
    num_bands: int,
    hashes_per_band: int,
    seed: int = 0,
    only: slice = slice(None),
) -> Column:
    """Return one key per band selected by ``only``. The name must be non-null and at least three bytes long.

    Two names with trigram Jaccard index j share a key with probability
    ``1 - (1 - j ** hashes_per_band) ** num_bands``.
    """

    def compute_band_keys(names: pa.Array) -> pa.Array:
        lengths = pc.binary_length(names).to_numpy().astype(np.int64)
        chars = np.frombuffer("".join(names.to_pylist()).encode(), np.uint8).astype(
            np.int64
        )
        trigram_offsets = np.cumsum(lengths - 2) - (lengths - 2)
        positions = np.arange((lengths - 2).sum()) + 2 * np.repeat(
            np.arange(len(names)), lengths - 2
        )
        trigrams, inverse = np.unique(
            chars[positions] << 16 | chars[positions + 1] << 8 | chars[positions + 2],
            return_inverse=True,
        )

        # Tabulation hashing: one random number per (hash function, position in trigram, byte value).
        tables = np.random.default_rng(seed).integers(
            2**32, size=(num_bands, hashes_per_band, 3, 256), dtype=np.uint32
        )
        keys = np.zeros((len(tables[only]), len(names)), np.int64)
        for band, band_tables in enumerate(tables[only]):
            for table0, table1, table2 in band_tables:
                hashes = (
                    table0[trigrams >> 16]
                    ^ table1[trigrams >> 8 & 255]
                    ^ table2[trigrams & 255]
                )
                keys[band] = keys[band] * 1_000_003 + np.minimum.reduceat(
                    hashes[inverse], trigram_offsets
                )
        return pa.FixedSizeListArray.from_arrays(
            pa.array(keys.T.ravel()), len(keys)
        ).cast(pa.list_(pa.int64()))

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF or moving it past a filter.
    return F.arrow_udf(compute_band_keys, ArrayType(LongType())).asNondeterministic()(
        name
    )
