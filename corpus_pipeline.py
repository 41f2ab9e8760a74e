"""Training corpus pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus folder. All stages but
the last preserve the input columns, including extra ones. See each stage's operator for how it handles
nulls, empty or very long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm import queries
from placelink.llm.bpe import encode_and_decode
from placelink.llm.documents import pack_columns, unpack_columns, word_count
from placelink.llm.exact_dedup import drop_exact_duplicates
from placelink.llm.mixing import plan_mixture
from placelink.llm.quality import score_quality
from placelink.llm.simhash import drop_near_duplicates
from placelink.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train the quality classifier on the folder's labels and drop the documents it rejects."""
    scored_df = score_quality(
        pack_columns(docs, text=F.col("text")),
        queries.train_quality_model(spark, folder),
    )
    return unpack_columns(
        scored_df.filter(queries.QUALITY_TASK.predicts_one(F.col("score")))
    )


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the first of each group."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the first of each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Upsampled rows keep their ``doc_id``."""
    return plan_mixture(
        docs, queries.source_weights, word_count("text"), F.array("source")
    ).select(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and the decoded text."""
    return queries.compute_token_digests(
        encode_and_decode(docs, queries.load_encoding_vocabulary()), "token_ids"
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_distinct_texts),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    *preprocessing_stages, (_, last_stage) = PIPELINE_STAGES
    docs = queries.read_table(spark, corpus_dir, "documents")
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
    return last_stage(spark, docs, corpus_dir)
