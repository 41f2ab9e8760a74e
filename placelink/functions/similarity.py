"""Jaro-Winkler similarity (Jaro 1989, Winkler 1990), for which Spark has no built-in function."""

import sys
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

PREFIX_LENGTH = 4
PREFIX_WEIGHT = 0.1
PREFIX_MIN_JARO = 0.7

# The pair index, code point and character index are packed into one 63-bit sort key.
_PAIRS_AT_ONCE = 2**11
_CODE_BITS = 21
_INDEX_BITS = 31

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaro-Winkler similarity of two full names from 0 to 100, rounded down.

    The result is null if either name is null. An empty name scores 0, even against another empty name.
    """
    # Marked non-deterministic only so that filtering on the result does not evaluate the UDF again.
    return F.arrow_udf(jaro_winkler, IntegerType()).asNondeterministic()(left, right)


def jaro_winkler(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute ``name_similarity`` for one Arrow batch, vectorized over names of any length and script."""
    null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    left = left.fill_null("")
    right = right.fill_null("")
    similarity = np.where(pc.binary_length(left).to_numpy() > 0, 100, 0).astype(
        np.int32
    )
    unequal_indices = np.flatnonzero(pc.not_equal(left, right))
    for start in range(0, len(unequal_indices), _PAIRS_AT_ONCE):
        chunk_indices = unequal_indices[start : start + _PAIRS_AT_ONCE]
        names = _FlattenedNames.of(
            pa.concat_arrays([left.take(chunk_indices), right.take(chunk_indices)])
        )
        prefix_length = _common_prefix_length(*np.split(names.openings(), 2, axis=1))
        similarity[chunk_indices] = _jaro_winkler_score(
            *_match_characters(names), prefix_length, *names.lengths.reshape(2, -1)
        )
    return pa.array(similarity, mask=null_mask)


def similarity_upper_bounds(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a matrix of similarity upper bounds for all left/right name pairs, treating nulls as empty.

    Each bound assumes that all shared characters match with no transpositions.
    """
    names = _FlattenedNames.of(pa.concat_arrays([left, right]).fill_null(""))
    char_keys = np.sort(names.owners << _CODE_BITS | names.codes)
    occurrence = np.arange(len(char_keys)) - np.searchsorted(char_keys, char_keys)
    features = np.unique_inverse(
        occurrence << _CODE_BITS | char_keys & (1 << _CODE_BITS) - 1
    )
    indicators = np.zeros((len(names.lengths), len(features.values)), np.float32)
    indicators[char_keys >> _CODE_BITS, features.inverse_indices] = 1

    num_left, prefixes = len(left), names.openings()
    shared_counts = (indicators[:num_left] @ indicators[num_left:].T).astype(np.int32)
    prefix_length = _common_prefix_length(
        prefixes[:, :num_left, None], prefixes[:, None, num_left:]
    )
    return _jaro_winkler_score(
        shared_counts,
        0,
        prefix_length,
        names.lengths[:num_left, None],
        names.lengths[num_left:],
    )


class _FlattenedNames(NamedTuple):
    """Names as a flat code point array, with each code point's name index and each name's offset and length."""

    codes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, names: pa.Array) -> Self:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(names)], names.cast(pa.string())), ""
        )[0].as_py()
        lengths = pc.utf8_length(names).to_numpy().astype(np.int64)
        name_indices = np.repeat(np.arange(len(names)), lengths)
        return cls(
            np.frombuffer(joined.encode("utf-32-le"), "<i4"),
            name_indices,
            np.cumsum(lengths) - lengths,
            lengths,
        )

    def openings(self) -> np.ndarray:
        """Return prefix code points, one row per position. Each short name is padded with a unique sentinel."""
        positions = np.arange(PREFIX_LENGTH)[:, None]
        codes = np.append(self.codes, 0).take(self.starts + positions, mode="clip")
        return np.where(
            positions < self.lengths, codes, -1 - np.arange(len(self.lengths))
        )


def _common_prefix_length(
    left_prefixes: np.ndarray, right_prefixes: np.ndarray
) -> np.ndarray:
    return sum(accumulate(left_prefixes == right_prefixes, np.logical_and))


def _match_characters(names: _FlattenedNames) -> tuple[np.ndarray, np.ndarray]:
    """Count matching and out-of-order characters per pair, given all left names followed by all right names.

    Each distinct character can be matched independently, so its sorted positions in the two names
    are paired with a two-pointer merge. All merges advance together in vectorized steps.
    """
    num_pairs = len(names.lengths) // 2
    match_windows = np.maximum(names.lengths.reshape(2, -1).max(axis=0) // 2 - 1, 0)
    pair_by_char = np.repeat(np.tile(np.arange(num_pairs), 2), names.lengths)
    sorted_keys = np.sort(
        (pair_by_char << _CODE_BITS | names.codes) << _INDEX_BITS
        | np.arange(len(pair_by_char))
    )
    char_keys = np.append(sorted_keys >> _INDEX_BITS, -1)
    char_indices = sorted_keys & (1 << _INDEX_BITS) - 1

    is_right = char_indices >= names.starts[num_pairs]
    same_key = char_keys[1:-1] == char_keys[:-2]
    run_starts = np.flatnonzero(
        np.append(True, ~same_key | (is_right[1:] != is_right[:-1]))
    )
    shared_runs = np.flatnonzero(same_key[run_starts[1:] - 1])
    left = run_starts[shared_runs]
    right = run_starts[shared_runs + 1]
    is_matched = np.zeros(len(char_indices), bool)
    offsets = names.starts[num_pairs:] - names.starts[:num_pairs]
    while len(left):
        current_keys = char_keys[left]
        pair_index = current_keys >> _CODE_BITS
        left_index = char_indices[left]
        right_index = char_indices[right]
        gap = right_index - left_index - offsets[pair_index]
        window = match_windows[pair_index]
        advance_left = gap >= -window
        advance_right = gap <= window
        matched = np.flatnonzero(advance_left & advance_right)
        is_matched[left_index[matched]] = is_matched[right_index[matched]] = True
        left = left + advance_left
        right = right + advance_right
        active = np.flatnonzero(~is_right[left] & (char_keys[right] == current_keys))
        left, right = left[active], right[active]

    left_matches, right_matches = np.flatnonzero(is_matched).reshape(2, -1)
    pair_index = pair_by_char[left_matches]
    is_transposed = names.codes[left_matches] != names.codes[right_matches]
    return np.bincount(pair_index, minlength=num_pairs), np.bincount(
        pair_index, is_transposed, num_pairs
    )


def _jaro_winkler_score(
    matches: np.ndarray,
    out_of_order: np.ndarray | int,
    prefix_length: np.ndarray,
    *lengths: np.ndarray
) -> np.ndarray:
    left_ratio, right_ratio = (matches / np.maximum(length, 1) for length in lengths)
    jaro = (
        left_ratio
        + right_ratio
        + (matches - out_of_order // 2) / np.maximum(matches, 1)
    ) / 3
    prefix_bonus = np.where(
        jaro > PREFIX_MIN_JARO, prefix_length * PREFIX_WEIGHT * (1 - jaro), 0
    )
    # The epsilon stops floating-point error from rounding exact percentages down by one.
    return np.floor(100 * (jaro + prefix_bonus) + 1e-9).astype(np.int32)
