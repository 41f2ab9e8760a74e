"""Document quality classifier using weighted k-nearest neighbours in a latent semantic analysis (LSA) space."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from placelink.llm.batches import flatten_bytes, map_slices, offsets_to_run_ids
from placelink.llm.documents import sanitize_text
from placelink.llm.training import sample_training_data

MAX_EXAMPLES = 6000
DIMENSIONS = 48
NEIGHBOURS = 15

# Each drop of this size in cosine similarity divides a weight by e, so a few close neighbours outweigh distant ones.
VOTE_TEMPERATURE = 0.03

# Hash buckets per feature group: words, character-shape trigrams, and the distance
# to the previous occurrence of the same word or line.
WORD_TERMS = 512
SHAPE_TERMS = 480
REPEAT_TERMS = 32

# Number of documents compared against all training examples at a time.
_BLOCK_ROWS = 128

# Byte-to-shape lookup table: "a" for lowercase letters and non-ASCII bytes, "A" for uppercase, "0" for digits.
_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[0x80:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Labelled training examples as unit vectors, with the IDF weights and LSA basis used to embed new texts."""

    term_weights: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalized LSA embedding of each text, or a zero vector if it has no terms."""
        return _l2_normalize_rows(
            _tf_idf(_term_counts(texts), self.term_weights) @ self.basis
        )

    def vote(self, embeddings: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the weighted fraction of positive labels among the nearest neighbours, including ties at the cutoff."""
        if not len(self.labels):
            return np.full(len(embeddings), 0.5)
        similarities = embeddings @ self.examples.T
        cutoff_index = max(0, len(self.labels) - neighbours)
        # The tolerance and rounding keep scores independent of BLAS summation order.
        min_similarity = (
            np.partition(similarities, cutoff_index, axis=1)[:, cutoff_index, None]
            - 1e-9
        )
        row_ids, neighbour_ids = np.nonzero(similarities >= min_similarity)
        weights = np.exp((similarities[row_ids, neighbour_ids] - 1) / VOTE_TEMPERATURE)
        return np.round(
            np.bincount(row_ids, weights * self.labels[neighbour_ids])
            / np.bincount(row_ids, weights),
            9,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit an LSA model (Deerwester et al. 1990) on at most ``max_examples`` labelled documents.

    ``labels`` has the id column and a ``label`` column, where 1 means good quality. Only the sample's term
    counts are collected to the driver (4 kB per example), and the model stores ``dimensions`` values per example.
    """
    sample_df = sample_training_data(docs, labels, max_examples, id_column, text)
    features_df = sample_df.select(
        "draw",
        "label",
        map_slices(sample_df["text"], _count_slices, "array<int>").alias("terms"),
    )
    examples = features_df.toArrow().sort_by("draw")
    counts = (
        pc.list_flatten(examples["terms"])
        .to_numpy()
        .reshape(-1, WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS)
    )
    idf_weights = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _tf_idf(counts, idf_weights)
    basis = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:].copy()
    return QualityModel(
        idf_weights,
        basis,
        _l2_normalize_rows(tfidf @ basis),
        examples["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Add or replace a ``score`` column in [0, 1]. Each row's score depends only on its full text.

    The model is broadcast, so no shuffle is needed. Null and empty texts are equidistant from all training
    examples and score the overall fraction of positive labels. A model without examples scores every row 0.5.
    """
    score_fn = partial(
        _score_slices, docs.sparkSession.sparkContext.broadcast(vars(model)), neighbours
    )
    return docs.withColumn("score", map_slices(sanitize_text(text), score_fn, "double"))


def _count_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        pa.array(list(_term_counts(texts).astype(np.int32)), pa.list_(pa.int32()))
        for texts in slices
    )


def _score_slices(
    shared: Broadcast, neighbours: int, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    model = QualityModel(**shared.value)
    for texts in slices:
        blocks = np.split(
            model.embed(texts), range(_BLOCK_ROWS, len(texts), _BLOCK_ROWS)
        )
        yield pa.array(
            np.concatenate([model.vote(block, neighbours) for block in blocks])
        )


def _term_counts(texts: pa.Array) -> np.ndarray:
    """Build the document-term matrix: one row per text, with the three feature groups concatenated."""
    word_text_ids, words = _dictionary_encode_parts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    line_text_ids, lines = _dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_terms = np.fromiter(map(zlib.crc32, unique_words), np.int64) % WORD_TERMS
    feature_groups = (
        (word_text_ids, word_terms[words.indices.to_numpy()], WORD_TERMS),
        (*_shape_terms(texts), SHAPE_TERMS),
        (word_text_ids, _repeat_terms(word_text_ids, words), REPEAT_TERMS // 2),
        (line_text_ids, _repeat_terms(line_text_ids, lines), REPEAT_TERMS // 2),
    )
    counts = (
        np.bincount(text_ids * width + terms, minlength=len(texts) * width)
        for text_ids, terms, width in feature_groups
    )
    return np.hstack([group_counts.reshape(len(texts), -1) for group_counts in counts])


def _dictionary_encode_parts(
    parts: pa.ListArray,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the source text indices and dictionary-encoded values of all non-empty words or lines, in order."""
    is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        offsets_to_run_ids(parts.offsets.to_numpy())[is_non_empty],
        parts.values.filter(is_non_empty).dictionary_encode(),
    )


def _shape_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf8_bytes, offsets = flatten_bytes(texts)
    shapes = _SHAPES.take(utf8_bytes)
    text_ids = offsets_to_run_ids(offsets)
    trigrams = shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]
    # Knuth's golden-ratio multiplicative hash, scaled to the number of buckets.
    terms = (trigrams * np.uint32(0x9E3779B1) >> 16) * SHAPE_TERMS >> 16
    within_text = text_ids[:-2] == text_ids[2:]
    return text_ids[:-2][within_text], terms[within_text].view(np.int32)


def _repeat_terms(text_ids: np.ndarray, parts: pa.DictionaryArray) -> np.ndarray:
    """Return the bit length of each part's distance to its previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(
        parts.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(parts))
    )
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (np.diff(text_ids[positions]) == 0)
    terms = np.zeros(len(parts), np.int32)
    terms[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return np.minimum(terms, REPEAT_TERMS // 2 - 1)


def _tf_idf(counts: np.ndarray, idf_weights: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequency, L2-normalizing each feature group so that none dominates."""
    tfidf = np.sqrt(counts)
    tfidf *= idf_weights
    for feature_group in np.split(
        tfidf, [WORD_TERMS, WORD_TERMS + SHAPE_TERMS], axis=1
    ):
        feature_group[:] = _l2_normalize_rows(feature_group)
    return tfidf


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
