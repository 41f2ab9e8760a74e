"""Synthetic test documents and brute-force reference helpers."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession

from placelink.runtime import create_local_dataframe

_SYLLABLES = [consonant + vowel for consonant in "bdfglmnprstv" for vowel in "aeiou"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words from a seed."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "word", "b"),
    (5, "Two  WORDS", "b"),
    (6, "two\nwords", "b"),
    (7, "It's 42 ÉTÉS, 漢字 \U0001f600\x00 <|endoftext|>  they'll   \x1c go ", "é"),
    (8, generate_text(8, 30_000), "a"),
    (9, "e" * 50_001, "b"),
    (10, generate_text(10, 60), "a"),
    (10, generate_text(10, 60), "a"),
    (11, generate_text(10, 60), "Z"),
    (None, generate_text(10, 60), "a"),
    (None, generate_text(12, 60), None),
    (-(2**63), generate_text(13, 60), "a"),
]

CONFLICTING_COLUMNS = (
    "row",
    "id",
    "digest",
    "node",
    "score",
    "copies",
    "pattern",
    "spans",
    "token_ids",
    "a.b",
)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(output_dir: Path, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``output_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
