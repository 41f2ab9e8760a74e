"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each Spark task.

No shuffle is required. Each task encodes a distinct word once and stores the result in a bounded cache.

Every input row produces one output row. Null texts and token ids are treated as empty, words and texts
have no length limit, and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm import batches
from placelink.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_slices,
    offsets_to_run_ids,
    lengths_to_offsets,
)
from placelink.llm.documents import pack_columns, unpack_columns, sanitize_text
from placelink.llm.pretokenizer import Pretokenizer

# The dtype of packed ``token_ids``. Training data loaders can memory-map it without conversion.
TOKEN_ID = np.dtype("<u4")

# A task clears its cache of encoded words once it exceeds this many entries.
REMEMBERED_WORDS = 750_000

# Bytes of text per encode batch. Uncached words share one merge query, as each iteration has a fixed overhead.
_ENCODE_BATCH_SIZE = 1 << 21

# Bytes of token ids per decode query. The ordered aggregation uses over 100 bytes of memory per token.
_DECODE_BATCH_SIZE = 1 << 19

# One row per token, spanning bytes [start, stop) of the concatenated words. next_token is null at the end of a word.
# Each iteration merges every word's leftmost lowest-rank pair. A merge only creates pairs of higher rank, so later
# occurrences of the same pair would be merged next anyway. Merging them in the same iteration means that a word of a
# million identical letters needs only a few iterations.
MERGE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, settled) AS (
    SELECT word, start, start + 1, token, next_token, false FROM symbols
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, start, stop, rank, token = next_token AS may_overlap
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT settled
        ), best AS MATERIALIZED (
            SELECT word, min(rank) AS rank FROM pairs GROUP BY word
        ), best_pairs AS MATERIALIZED (
            SELECT * FROM pairs JOIN best USING (word, rank)
        ), runs_of_one_token AS (
            SELECT *, start - (stop - start) * row_number() OVER (PARTITION BY word ORDER BY start) AS run
            FROM best_pairs
            WHERE may_overlap
        ), left_halves AS MATERIALIZED (
            SELECT start, stop FROM best_pairs WHERE NOT may_overlap
            UNION ALL
            SELECT start, stop FROM runs_of_one_token
            QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY start) % 2 = 1
        )
        SELECT
            word,
            coalesce(absorbed.start, tokens.start),
            tokens.stop,
            if(absorbed.start IS NULL, token, rank),
            if(neighbour.start IS NULL OR next_token IS NULL, next_token, rank),
            rank IS NULL
        FROM tokens
        ANTI JOIN left_halves ON left_halves.start = tokens.start
        LEFT JOIN best USING (word)
        LEFT JOIN left_halves AS absorbed ON absorbed.stop = tokens.start
        LEFT JOIN left_halves AS neighbour ON neighbour.start = tokens.stop
        WHERE NOT settled
    )
)
SELECT start, token FROM tokens WHERE settled ORDER BY start
"""

DECODE_TOKENS_SQL = """
SELECT text, list(piece ORDER BY position) AS pieces
FROM encoded JOIN vocabulary USING (token)
GROUP BY text
ORDER BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token bytes, merge rules, and a lookup of which adjacent bytes a merge can join."""

    tokens: pa.Table
    merges: pa.Table
    token_of_byte: np.ndarray
    can_join: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` rank file. The file only needs to be accessible from the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(piece): int(rank) for piece, rank in filter(None, lines)}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary. Raise ``ValueError`` if a multi-byte token is not a BPE merge of two earlier tokens."""
        merge_pairs = [
            _find_merge_pair(piece, ranks) for piece in ranks if len(piece) > 1
        ]
        merges = np.array(
            [
                (ranks[left], ranks[right], ranks[left + right])
                for left, right in merge_pairs
            ],
            np.int32,
        )
        can_join = np.zeros((256, 256), bool)
        for left, right in merge_pairs:
            can_join[left[-1], right[0]] = True
        return cls(
            tokens=pa.table(
                {"token": pa.array(ranks.values(), pa.uint32()), "piece": list(ranks)}
            ),
            merges=pa.table(
                list(merges.reshape(-1, 3).T), names=["token", "next_token", "rank"]
            ),
            token_of_byte=np.array(
                [ranks[bytes([byte])] for byte in range(256)], np.int32
            ),
            can_join=can_join,
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add a binary ``token_ids`` column with four little-endian bytes per token and no special tokens."""
    encode = partial(_encode_slices, vocabulary, Pretokenizer())
    return docs.withColumn(
        "token_ids",
        map_slices(sanitize_text(text), encode, "binary", _ENCODE_BATCH_SIZE),
    )


def decode_tokens(
    encoded: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column, which may contain partial characters. Out-of-vocabulary ids fail the job."""
    packed_ids = F.coalesce(F.col(token_ids), F.lit(b""))
    return encoded.withColumn(
        "decoded", map_slices(packed_ids, partial(_decode_slices, vocabulary), "binary")
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` bytes, using one Python worker per task instead of two."""
    round_trip = partial(_round_trip_slices, vocabulary, Pretokenizer())
    packed = pack_columns(
        docs,
        result=map_slices(
            sanitize_text(text),
            round_trip,
            "token_ids binary, decoded binary",
            _ENCODE_BATCH_SIZE,
        ),
    )
    return unpack_columns(
        packed, token_ids=F.col("result.token_ids"), decoded=F.col("result.decoded")
    )


class _Codec:
    """Per-task BPE codec that keeps the vocabulary and encoded-word cache in in-process DuckDB tables."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(vocabulary.merges).create("merges")
        self._db.from_arrow(vocabulary.tokens).create("vocabulary")
        self._forget_words()

    def encode(self, words: pa.DictionaryArray, text_offsets: np.ndarray) -> pa.Array:
        """Return packed token ids per text, given all words in order and the offset of each text's first word."""
        if self._known_words > REMEMBERED_WORDS:
            self._forget_words()
        self._db.register(
            "words",
            pa.table(
                {"piece": words.dictionary, "number": np.arange(len(words.dictionary))}
            ),
        )
        uncached_words = self._query(
            "SELECT piece FROM words ANTI JOIN known USING (piece)"
        )["piece"].combine_chunks()
        self._db.from_arrow(
            pa.table({"piece": uncached_words, "ids": self._merge(uncached_words)})
        ).insert_into("known")
        self._known_words += len(uncached_words)

        ids = self._query(
            "SELECT ids FROM words JOIN known USING (piece) ORDER BY number"
        )["ids"].combine_chunks()
        data, word_offsets = flatten_bytes(ids.take(words.indices))
        return to_binary_array(data, word_offsets[text_offsets]).cast(pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        return pa.concat_arrays(
            [
                self._decode(chunk)
                for chunk in batches.iter_slices(packed_ids, _DECODE_BATCH_SIZE)
            ]
        )

    def _decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % TOKEN_ID.itemsize).any() or not np.isin(
            data.view(TOKEN_ID), self._vocabulary.tokens[0]
        ).all():
            raise ValueError("The token ids do not belong to this vocabulary")
        tokens = data.view(TOKEN_ID)
        text_ids = offsets_to_run_ids(offsets // TOKEN_ID.itemsize)
        positions = np.arange(len(tokens), dtype=np.int32)
        self._db.register(
            "encoded",
            pa.table({"text": text_ids, "position": positions, "token": tokens}),
        )
        pieces_by_text = self._query(DECODE_TOKENS_SQL)

        # Arrow stores the pieces contiguously, so each text is the byte range from its first piece to its last.
        pieces = pieces_by_text["pieces"].combine_chunks()
        decoded, piece_offsets = flatten_bytes(pieces.values)
        lengths = np.zeros(len(packed_ids), np.int64)
        lengths[pieces_by_text["text"].to_numpy()] = np.diff(
            piece_offsets[pieces.offsets.to_numpy()]
        )
        return to_binary_array(decoded, lengths_to_offsets(lengths)).cast(pa.binary())

    def _merge(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        tokens = self._vocabulary.token_of_byte[data]
        # If no merge can join two adjacent bytes, the two sides can be encoded as separate words.
        is_word_end = ~self._vocabulary.can_join[data, np.roll(data, -1)]
        is_word_end[offsets[1:] - 1] = True
        symbols = {
            "word": np.cumsum(np.roll(is_word_end, 1), dtype=np.int32),
            "start": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "next_token": pa.array(np.roll(tokens, -1), mask=is_word_end),
        }
        self._db.register("symbols", pa.table(symbols))
        merged = self._query(MERGE_WORDS_SQL)
        token_offsets = np.searchsorted(merged["start"].to_numpy(), offsets)
        return to_binary_array(
            merged["token"].to_numpy().astype(TOKEN_ID),
            token_offsets * TOKEN_ID.itemsize,
        )

    def _forget_words(self) -> None:
        self._db.execute("CREATE OR REPLACE TABLE known (piece BLOB, ids BLOB)")
        self._known_words = 0

    def _query(self, sql: str) -> pa.Table:
        return self._db.sql(sql).to_arrow_table()


def _encode_slices(
    vocabulary: Vocabulary, words: Pretokenizer, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    codec = _Codec(vocabulary)
    return (codec.encode(*words.split(texts)) for texts in slices)


def _decode_slices(
    vocabulary: Vocabulary, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    return map(_Codec(vocabulary).decode, slices)


def _round_trip_slices(
    vocabulary: Vocabulary, words: Pretokenizer, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    codec = _Codec(vocabulary)
    for texts in slices:
        token_ids = codec.encode(*words.split(texts))
        yield pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )


def _find_merge_pair(piece: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """Recover the two tokens that merge into ``piece``, since rank files do not store merge pairs."""
    piece_rank = ranks[piece]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, piece_rank) for left, right in pairwise(parts)
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] >= piece_rank:
            raise ValueError(
                f"The token {piece!r} is not the merge of two earlier tokens"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]
