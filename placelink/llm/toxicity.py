"""Compression-based toxicity classifier: toxic text compresses better with a dictionary trained on toxic text.

Toxic documents consist mostly of non-toxic words, so dictionaries built from each class's most frequent
strings are nearly identical and their difference is noise. Each zstandard dictionary is therefore built
from the most discriminative segments of its class instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.batches import map_slices, lengths_to_offsets
from placelink.llm.documents import sanitize_text
from placelink.llm.training import Calibration, sample_training_data
from placelink.runtime import materialize

MAX_EXAMPLES = 12_000

# Segment length, starting at the space before a word. Also the shortest match that reduces zstandard's output size.
SEGMENT_BYTES = 6
DICTIONARY_SEGMENTS = 2000

# zstandard stores literals uncompressed below 64 bytes, so size differences come only from dictionary matches.
WINDOW_BYTES = 60

# Candidate minimums for the bytes the toxic dictionary must save to flag a window as toxic; calibration picks one.
WINDOW_THRESHOLDS = (1, 2, 3, 4, 5)

# Windows per passage. A text is scored on its fraction of toxic windows and on its most toxic passage.
PASSAGE_WINDOWS = 16

# Minimum frequency ratio between classes and minimum log-likelihood ratio for a segment to be discriminative.
_MIN_LIFT, _MIN_EVIDENCE = 8.0, 10.0

# Only the most frequent segments in the sample are collected to the driver.
_CANDIDATE_SEGMENTS = 200_000

# A segment is counted once per distinct context of this length, so duplicates and boilerplate do not inflate it.
_CONTEXT_BYTES = 24

_FOLDS = 8

# Translation table that maps ASCII punctuation and control characters to spaces.
_SEPARATORS = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Windows are padded because zstandard skips matching in the last bytes and stores a block raw unless it saves several.
_PADDING = bytes(32)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the non-toxic and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the bytes-saved threshold for a toxic window, and the probability calibration."""

    dictionaries: CompressionDictionaries
    window_threshold: int
    calibration: Calibration


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents. ``labels`` has the id column and a ``label`` (1 for toxic).

    Calibration uses out-of-fold scores: each example is compressed with dictionaries trained on the other folds.
    """
    sample_df = sample_training_data(docs, labels, max_examples, id_column, text)
    sample_df = materialize(
        sample_df.select(
            "text", "label", F.pmod(F.hash("text"), F.lit(_FOLDS)).alias("fold")
        )
    )
    segments, counts = _count_segments(sample_df)
    totals = counts.sum(axis=1)
    fold_dictionaries = [
        _train_dictionaries(segments, totals - counts[:, fold])
        for fold in range(_FOLDS)
    ]

    schema = "label int, threshold int, share double, passage double"
    scored_examples = sample_df.mapInArrow(
        partial(_score_examples, fold_dictionaries), schema
    ).toArrow()
    scored_examples = scored_examples.sort_by(
        [(column, "ascending") for column in scored_examples.column_names]
    )
    _, threshold, calibration = min(
        _calibrate(scored_examples, threshold) for threshold in WINDOW_THRESHOLDS
    )
    return ToxicityModel(_train_dictionaries(segments, totals), threshold, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with each row's toxicity probability, without a shuffle.

    The score depends only on the windows, which cover the full text without truncation. Null or empty text
    scores the same as any text with no toxic windows. A model trained on no examples always scores 0.5.
    """
    return docs.withColumn(
        "score",
        map_slices(sanitize_text(text), partial(_score_slices, model), "double"),
    )


class _WindowCompressor:
    """Compresses the overlapping windows of a text with both dictionaries."""

    def __init__(self, dictionaries: CompressionDictionaries) -> None:
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=SEGMENT_BYTES,
            window_log=17,
            hash_log=16,
            chain_log=16,
            search_log=3,
        )
        self._compressors = []
        for content in (dictionaries.ordinary, dictionaries.toxic):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )

    def savings(self, text: bytes) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
        overlap = SEGMENT_BYTES
        # Prepend a space because zstandard never starts a match at a window's first byte.
        text = b" " + text
        starts = range(0, max(1, len(text) - overlap), WINDOW_BYTES - overlap)
        windows = [text[start : start + WINDOW_BYTES] + _PADDING for start in starts]
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(c.compress, windows)), int)
            for c in self._compressors
        )
        return non_toxic_sizes - toxic_sizes


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Convert each text to lowercase, space-delimited words. Short words are padded so no segment spans two."""
    tokenized = (
        text.translate(_SEPARATORS).split()
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    )
    return [
        b" %b " % b" ".join(map(bytes.ljust, tokens, repeat(SEGMENT_BYTES - 2)))
        for tokens in tokenized
    ]


def _count_segments(sample_df: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Return the most frequent segments and their distinct context counts, with shape (segments, folds, labels)."""
    contexts_df = sample_df.select(
        "label",
        "fold",
        map_slices(sample_df["text"], _context_slices, "array<binary>").alias(
            "contexts"
        ),
    ).select("label", "fold", F.explode("contexts").alias("context"))
    deduped_df = contexts_df.groupBy(
        F.substring("context", 1, SEGMENT_BYTES).alias("segment"),
        F.hash("context"),
        "label",
    ).agg(F.min("fold").alias("fold"))
    count_exprs = [
        F.expr(f"count_if(fold = {fold} AND label = {label})")
        for fold in range(_FOLDS)
        for label in (0, 1)
    ]
    counts_df = deduped_df.groupBy("segment").agg(
        F.count("*").alias("total"), F.array(*count_exprs).alias("counts")
    )
    candidates = (
        counts_df.filter("total > 2")
        .orderBy(F.desc("total"), "segment")
        .limit(_CANDIDATE_SEGMENTS)
        .toArrow()
    )
    return candidates["segment"].to_pylist(), pc.list_flatten(
        candidates["counts"]
    ).to_numpy().reshape(-1, _FOLDS, 2)


def _context_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in slices:
        yield pa.array(
            [_extract_contexts(text) for text in _normalize_texts(texts)],
            pa.list_(pa.binary()),
        )


def _extract_contexts(text: bytes) -> list[bytes]:
    is_space = np.frombuffer(text, np.uint8) == ord(" ")
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]).tolist()
    return list({text[start : start + _CONTEXT_BYTES] for start in starts})


def _train_dictionaries(
    segments: Sequence[bytes], counts: np.ndarray
) -> CompressionDictionaries:
    non_toxic, toxic = counts.T
    return CompressionDictionaries(
        _build_dictionary(segments, non_toxic, toxic),
        _build_dictionary(segments, toxic, non_toxic),
    )


def _build_dictionary(
    segments: Sequence[bytes], class_counts: np.ndarray, other_counts: np.ndarray
) -> bytes:
    """Build a dictionary of a class's most discriminative segments, ranked by log-likelihood ratio (Dunning 1993)."""
    expected = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
    observed = np.clip(
        class_counts / np.maximum(class_counts + other_counts, 1), 1e-12, 1 - 1e-12
    )
    llr = class_counts * np.log(observed / expected) + other_counts * np.log(
        (1 - observed) / (1 - expected)
    )
    eligible = np.flatnonzero(
        (llr >= _MIN_EVIDENCE)
        & (class_counts / expected >= _MIN_LIFT * other_counts / (1 - expected))
    )
    top_indices = eligible[np.argsort(llr[eligible], kind="stable")][
        -DICTIONARY_SEGMENTS:
    ]
    # Normalized text never contains a newline, and zstandard does not index the last 8 bytes of a dictionary.
    return b"\n".join(segments[index] for index in top_indices) + b"\n" * 9


def _compute_raw_scores(is_toxic: np.ndarray) -> tuple[float, float]:
    """Return a text's fraction of toxic windows and its maximum toxic window count per passage, both log-scaled."""
    # Smooth the denominator so that one spurious match does not flag a very short text.
    toxic_fraction = is_toxic.sum() / (len(is_toxic) + 4)
    prefix_sums = lengths_to_offsets(is_toxic)
    passage_size = min(PASSAGE_WINDOWS, len(is_toxic))
    return np.log1p(100 * toxic_fraction), np.log1p(
        (prefix_sums[passage_size:] - prefix_sums[:-passage_size]).max()
    )


def _score_examples(
    by_fold: Sequence[CompressionDictionaries], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressors = [_WindowCompressor(dictionaries) for dictionaries in by_fold]
    row_type = pa.struct(
        {
            "label": pa.int32(),
            "threshold": pa.int32(),
            "share": pa.float64(),
            "passage": pa.float64(),
        }
    )
    for batch in batches:
        rows = []
        for text, label, fold in zip(
            _normalize_texts(batch["text"]),
            batch["label"].tolist(),
            batch["fold"].tolist(),
        ):
            savings = compressors[fold].savings(text)
            rows += [
                (label, threshold, *_compute_raw_scores(savings >= threshold))
                for threshold in WINDOW_THRESHOLDS
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _calibrate(
    scored_examples: pa.Table, threshold: int
) -> tuple[float, int, Calibration]:
    """Fit a calibration for one window threshold and return (sum of squared errors, threshold, calibration)."""
    rows = scored_examples.filter(pc.field("threshold") == threshold)
    scores = np.column_stack([rows["share"], rows["passage"]])
    labels = rows["label"].to_numpy()
    calibration = Calibration.fit(scores, labels)
    return (
        ((calibration.probabilities(scores) - labels) ** 2).sum(),
        threshold,
        calibration,
    )


def _score_slices(
    model: ToxicityModel, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    compressor = _WindowCompressor(model.dictionaries)
    for texts in slices:
        scores = [
            _compute_raw_scores(compressor.savings(text) >= model.window_threshold)
            for text in _normalize_texts(texts)
        ]
        yield pa.array(model.calibration.probabilities(np.array(scores)))
