"""Blocking keys from the binary Golay code: 64-bit fingerprints within a small Hamming distance always share a key.

The (23, 12) Golay code is perfect: every 23-bit word is within three bits of exactly one codeword.
Two words that differ in two bits have an intermediate word whose codeword is within four bits of
both, and no word has more than six codewords within that distance (Berkovich and El-Qawasmeh 2000).
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
CODEWORDS = 1 << INDEX_BITS

# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Above this Hamming distance, every segment could differ in three bits, which no key tolerates.
MAX_DISTANCE = 8

# Sentinel tolerance for a segment that a table excludes from its keys.
_ANY_DISTANCE = WORD_BITS


class GolayKeys:
    """Generates blocking keys such that any two fingerprints within ``max_distance`` bits share at least one.

    However the differing bits are distributed over the three segments, the two closest segments contain few.
    Each key table tolerates a set distance in each of two segments, and the tables cover every possible
    distribution. A distance of four needs six tables and about 47 keys, each with at least 24 bits;
    the 12 bits of a single codeword would let buckets grow with the corpus.

    Unrelated fingerprints then collide at a rate of about 1 in 16,000. ``wide`` lowers this to 1 in 450,000
    at the cost of four times as many keys: differences in all three segments get a table that uses all three.
    """

    def __init__(self, max_distance: int, wide: bool = False) -> None:
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
        self.max_distance = max_distance
        self.tables = _tolerance_tables(max_distance, wide)
        self._index_flips = _index_flips()

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys for signed 64-bit fingerprints, as parallel arrays of fingerprint indices and keys."""
        segments = [
            self._segment_keys(fingerprints >> offset & (1 << width) - 1)
            for offset, width in SEGMENTS
        ]
        all_indices, all_keys = [], []
        for table_index, tolerances in enumerate(self.tables):
            indices = np.arange(len(fingerprints))
            keys = np.zeros(len(fingerprints), np.int64)
            for keys_by_tolerance, tolerance in zip(segments, tolerances):
                if tolerance != _ANY_DISTANCE:
                    subkeys = keys_by_tolerance[tolerance][indices]
                    row, column = np.nonzero(subkeys >= 0)
                    indices = indices[row]
                    keys = (
                        keys[row] << (INDEX_BITS if tolerance else WORD_BITS)
                        | subkeys[row, column]
                    )
            all_indices.append(indices)
            all_keys.append(keys | table_index << 2 * WORD_BITS)
        return np.concatenate(all_indices), np.concatenate(all_keys)

    def is_first_table(self, keys: np.ndarray, xor_masks: np.ndarray) -> np.ndarray:
        """Check whether each key is from the first table guaranteed to match a fingerprint pair with that XOR mask."""
        distances = np.column_stack(
            [
                np.bitwise_count(xor_masks >> offset & (1 << width) - 1)
                for offset, width in SEGMENTS
            ]
        )
        within_tolerance = (distances[:, None, :] <= np.array(self.tables)).all(axis=2)
        return within_tolerance.argmax(axis=1) == keys >> 2 * WORD_BITS

    def _segment_keys(self, words: np.ndarray) -> list[np.ndarray]:
        """Return each word's keys for tolerances of 0, 1 and 2 differing bits, padded with -1."""
        flips = self._index_flips[_syndromes(words)]
        codeword_indices = np.where(
            flips >= 0, (words >> CHECK_BITS)[:, None] ^ flips, -1
        )
        # Words one bit apart are each within four bits of the other's nearest codeword, so only one of the two is
        # needed as a shared key: the one that is ahead in cyclic index order.
        is_ahead = (
            codeword_indices - codeword_indices[:, :1]
        ) % CODEWORDS <= CODEWORDS // 2
        return [
            words[:, None],
            np.where(is_ahead, codeword_indices, -1),
            codeword_indices,
        ]


def _tolerance_tables(max_distance: int, wide: bool) -> list[tuple[int, ...]]:
    """Return the Hamming distance that each table tolerates per segment, tables with the fewest keys first."""
    tables = set()
    for distances in product(range(max_distance + 1), repeat=len(SEGMENTS)):
        if sum(distances) == max_distance:
            worst_segment = distances.index(max(distances))
            table = tuple(
                _ANY_DISTANCE if segment == worst_segment or count > 2 else count
                for segment, count in enumerate(distances)
            )
            tables.add((2, 2, 2) if wide and set(distances) <= {1, 2} else table)
    redundant = {
        table
        for table in tables
        for other in tables - {table}
        if all(np.less_equal(table, other))
    }
    return sorted(tables - redundant, key=lambda table: (sorted(table), table))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> CHECK_BITS + shift & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _index_flips() -> np.ndarray:
    """Map each syndrome to the index bit flips that reach each codeword within four bits, nearest first, padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    error_masks = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    flips = np.full((1 << CHECK_BITS, 6), -1)
    counts = np.zeros(1 << CHECK_BITS, int)
    for error_mask, syndrome in zip(error_masks, _syndromes(error_masks)):
        flips[syndrome, counts[syndrome]] = error_mask >> CHECK_BITS
        counts[syndrome] += 1
    return flips
