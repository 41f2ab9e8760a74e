"""Queries that run each operator with its production settings on a full corpus table.

A corpus folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Vocabularies are
loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.bpe import TOKEN_ID, Vocabulary, encode_and_decode
from placelink.llm.documents import sanitize_text, word_count
from placelink.llm.embedding_dedup import find_embedding_groups
from placelink.llm.exact_dedup import find_exact_groups
from placelink.llm.flow import Source
from placelink.llm.mixing import plan_mixture
from placelink.llm.pii import detect_pii, fit_span_model
from placelink.llm.pii_candidates import PII_KINDS
from placelink.llm.pii_examples import generate_synthetic_examples
from placelink.llm.quality import QualityModel, fit_quality_model, score_quality
from placelink.llm.simhash import find_simhash_groups
from placelink.llm.token_counts import MergeRules, count_tokens
from placelink.llm.toxicity import fit_toxicity_model, score_toxicity
from placelink.llm.warc import read_archives, write_archives
from placelink.operators.joins import lookup_join
from placelink.runtime import materialize, new_scratch_path

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Mixture weights, assigned to sources in name order and cycled as needed.
SOURCE_WEIGHTS = (5, 2, 1)

# Number of synthetic sentences used to train the PII span model.
SPAN_EXAMPLES = 9000


@dataclass(frozen=True)
class LabelTask:
    """A binary classification task: its column in ``labels``, held-out fold and decision threshold."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a row's ``doc_id`` is in the held-out fold."""
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.folds == self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for all rows outside the held-out fold."""
        labels_df = read_table(spark, folder, "labels")
        return labels_df.filter(~self.is_held_out()).select(
            "doc_id", F.col(self.column).alias("label")
        )

    def predicts_one(self, score: Column) -> Column:
        """Return whether a score is at or above the decision threshold."""
        return score >= self.threshold

    def report(self, scored_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for each scored document."""
        predicted = self.predicts_one(F.col("score")).cast("int")
        return scored_df.select(
            "doc_id",
            self.is_held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


QUALITY_TASK = LabelTask("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY_TASK = LabelTask("toxic", folds=3, held_out_fold=1, threshold=0.7)

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def load_encoding_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used to encode documents."""
    return Vocabulary.read(_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir))


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the corpus's labelled documents, excluding the held-out fold."""
    return fit_quality_model(
        read_table(spark, folder, "documents"),
        QUALITY_TASK.training_labels(spark, folder),
    )


def source_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Map each source to its mixture weight, given the full ordered list of sources."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def compute_token_digests(encoded_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encoded_df.selectExpr(
        "doc_id",
        f"length(token_ids) DIV {TOKEN_ID.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_exprs,
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for verifying that the encoding is lossless."""
    return compute_token_digests(
        encode_and_decode(
            read_table(spark, folder, "documents"),
            load_encoding_vocabulary(tokenizer_dir),
        )
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a scratch folder, read them back and summarize each page's record."""
    archive_path = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    records_df = materialize(
        read_archives(spark, archive_path).select(
            "page_id",
            "record_type",
            F.coalesce("refers_to_record", "record_id").alias("response"),
            F.length("payload").cast("long").alias("payload_bytes"),
            _hex_to_base32(F.sha1("payload")).alias("payload_digest"),
        )
    )
    responses_df = (
        records_df.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
    )
    return lookup_join(
        records_df.select("page_id", "record_type", "response"),
        responses_df,
        ["response"],
        "left",
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("if(record_type = 'revisit', refers_to, NULL) AS refers_to"),
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_simhash_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII spans in each document. The counts and digest cover only spans accepted by the strict rules."""
    model = fit_span_model(generate_synthetic_examples(spark, SPAN_EXAMPLES))
    pii_df = detect_pii(
        read_table(spark, folder, "documents").select("doc_id", "text"), model
    )

    def serialize_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.by_rule AND span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({serialize_spans_sql('filter(spans, span -> span.by_rule)')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be of good quality."""
    return QUALITY_TASK.report(
        score_quality(
            read_table(spark, folder, "documents"), train_quality_model(spark, folder)
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture weighted by ``SOURCE_WEIGHTS``."""
    documents_df = read_table(spark, folder, "documents")
    word_counts_df = materialize(
        documents_df.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixture = plan_mixture(
        word_counts_df, source_weights, F.col("size"), F.array("source")
    )
    plan_df = lookup_join(
        mixture.with_copies(word_counts_df), F.broadcast(mixture.sources), ["source"]
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_groups(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    documents_df = read_table(spark, folder, "documents")
    model = fit_toxicity_model(
        documents_df, TOXICITY_TASK.training_labels(spark, folder)
    )
    return TOXICITY_TASK.report(score_toxicity(documents_df, model))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the ``CONTEXT_TOKENS`` context window."""
    rules = MergeRules.read(_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    return count_tokens(read_table(spark, folder, "documents"), rules).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest id in its connected component."""
    return find_embedding_groups(read_table(spark, folder, "embeddings"))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, mapping each chunk of 10 hex digits to 8 Base32 digits."""
    chunks = F.regexp_extract_all(sha1_hex, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
