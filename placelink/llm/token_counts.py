"""Count byte-level BPE tokens without generating token ids."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placelink.llm.batches import map_slices, lengths_to_offsets
from placelink.llm.documents import sanitize_text
from placelink.llm.pretokenizer import Pretokenizer

# Maximum number of words in each task's LRU cache of token counts.
REMEMBERED_WORDS = 400_000

# Bytes that tokenizer files store as their Latin-1 character; all others are remapped to U+0100 and above.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class MergeRules:
    """BPE merge ranks keyed by symbol pair (one Latin-1 character per byte), and the special tokens."""

    ranks: dict[tuple[str, str], int]
    special_strings: tuple[str, ...] = ()

    @classmethod
    def read(cls, path: str | Path) -> MergeRules:
        """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pretokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        is_byte_level = (
            model["type"] == "BPE" and pretokenizer.get("type") == "ByteLevel"
        )
        if (
            not is_byte_level
            or pretokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("ignore_merges")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = dict(
            enumerate(
                (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100
            )
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                (left.translate(byte_decoder), right.translate(byte_decoder)): rank
                for rank, (left, right) in enumerate(pairs)
            },
            tuple(token["content"] for token in config["added_tokens"]),
        )

    def count(self, word: bytes) -> int:
        """Count a word's tokens as its byte length minus the number of merges, in O(n log n) time.

        Symbols are stored in a doubly linked list and candidate merges in a min-heap. Heap entries
        invalidated by an earlier merge are skipped when popped.
        """
        get_rank = self.ranks.get
        # The trailing empty string is a sentinel that follows the last symbol and, at index -1, precedes the first.
        symbols = [*word.decode("latin-1"), ""]
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 1))
        heap = [
            (rank, index)
            for index, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapq.heapify(heap)
        num_merges = 0
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_index[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            next_index[left] = next_index[right]
            prev_index[next_index[right]] = left
            num_merges += 1
            for first, second in ((prev_index[left], left), (left, next_index[left])):
                if (
                    new_rank := get_rank((symbols[first], symbols[second]))
                ) is not None:
                    heapq.heappush(heap, (new_rank, first))
        return len(word) - num_merges


def count_tokens(
    docs: DataFrame, rules: MergeRules, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens`` column without a shuffle.

    Null and empty texts have 0 tokens, and each special token in a text counts as one. Texts and
    words are never truncated, regardless of length.
    """
    count_fn = partial(_count_slices, rules, Pretokenizer())
    return docs.withColumn(
        "n_tokens", map_slices(sanitize_text(text_column), count_fn, "long")
    )


def _count_slices(
    rules: MergeRules, pretokenizer: Pretokenizer, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    count_word_tokens = lru_cache(REMEMBERED_WORDS)(rules.count)
    for texts in slices:
        segments, segment_offsets = _split_on_special_strings(
            texts, rules.special_strings
        )
        words, word_offsets = pretokenizer.split(segments)
        tokens_per_word = np.fromiter(
            map(count_word_tokens, words.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        non_special_counts = np.diff(
            lengths_to_offsets(tokens_per_word[words.indices.to_numpy()])[
                word_offsets[segment_offsets]
            ]
        )
        yield pa.array(non_special_counts + np.diff(segment_offsets) - 1)


def _split_on_special_strings(
    texts: pa.Array, special_tokens: tuple[str, ...]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on special tokens, returning a flat array of segments and each text's offsets into that array."""
    if not special_tokens:
        return texts, np.arange(len(texts) + 1)
    longest_first = sorted(special_tokens, key=len, reverse=True)
    segments = pc.split_pattern_regex(texts, "|".join(map(re.escape, longest_first)))
    return segments.values, segments.offsets.to_numpy()
