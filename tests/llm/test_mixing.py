"""Tests for source mixing: target allocation, min-cost flow and document sampling."""

from collections import Counter
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from placelink.llm import mixing, queries
from placelink.llm.documents import word_count
from placelink.llm.flow import COST_STEPS, allocate_capped_targets, min_cost_flow
from placelink.llm.mixing import plan_mixture
from placelink.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus
from tests.support import executed_plan, collect_sorted_rows


def test_redistributes_excess_until_targets_are_within_caps():
    targets = allocate_capped_targets(
        Fraction(100),
        {"a": 5, "b": 3, "c": 1, None: 1},
        {"a": 10, "b": 40, "c": 99, None: 99},
    )
    assert targets == {"a": 10, "b": 40, "c": 25, None: 25}


@pytest.mark.parametrize("seed", range(10))
def test_min_cost_flow_maximizes_quota_usage_and_minimizes_repetition(seed):
    rng = Random(seed)
    patterns = [("a", "b"), ("a",), ("b", "c")]
    quotas = {source: rng.randrange(1, 15) for source in "abc"}

    def objective(allocation):
        return -sum(allocation), sum(num_words * num_words for num_words in allocation)

    routings = product(range(quotas["a"] + 1), range(quotas["b"] + 1), repeat=2)
    feasible_allocations = (
        (ab_a + ab_b, a_a, bc_b + bc_c)
        for ab_a, ab_b, a_a, bc_b in routings
        if ab_a + a_a <= quotas["a"] and ab_b + bc_b <= quotas["b"]
        for bc_c in range(quotas["c"] + 1)
    )
    max_repeats = 1 + seed % 2
    flow = min_cost_flow(dict.fromkeys(patterns, COST_STEPS), quotas, max_repeats)
    allocation = [
        sum(source_flow[pattern] for source_flow in flow.values())
        for pattern in patterns
    ]
    assert objective(allocation) == min(
        objective(candidate)
        for candidate in feasible_allocations
        if max(candidate) <= max_repeats * COST_STEPS
    )
    assert all(flow[source].total() <= quota for source, quota in quotas.items())
    assert all(
        num_words >= 0
        for source_flow in flow.values()
        for num_words in source_flow.values()
    )


def test_routes_shared_documents_to_underfilled_source(spark):
    memberships = [["web", "books"]] * 10 + [["web"]] * 10 + [None, ["unweighted"]]
    docs = create_local_dataframe(
        spark, enumerate(memberships), "doc_id long, sources array<string>"
    )
    mixture = plan_mixture(
        docs, {"web": 1, "books": 1}, F.lit(8), F.col("sources"), budget_share=20 / 22
    )
    assert collect_sorted_rows(mixture.sources, "source", "source_size", "routed") == [
        ("books", 80, 80),
        ("unweighted", 8, 0),
        ("web", 160, 80),
    ]
    assert collect_sorted_rows(mixture.select(docs), "doc_id") == list(zip(range(20)))


def test_downsamples_skewed_source_by_seed_without_shuffle(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id % 7)) AS source"
    )

    def sample_mixture(df, seed):
        return plan_mixture(
            df, queries.source_weights, F.lit(1), F.array("source"), seed=seed
        ).select(df)

    sampled_rows = collect_sorted_rows(mixed_df := sample_mixture(docs, 0))
    assert Counter(source for _, source in sampled_rows)["hot"] == round(
        30_000 * 2 / 23
    )
    assert (
        sampled_rows
        == collect_sorted_rows(sample_mixture(docs.repartition(5), 0))
        != collect_sorted_rows(sample_mixture(docs, 1))
    )
    assert "hashpartitioning" not in executed_plan(mixed_df)


def test_query_meets_source_targets_within_tolerance(spark, data_dir):
    mix_pdf = queries.source_mix(spark, data_dir / "sf0.01").toArrow().to_pandas()
    texts = collect_sorted_rows(
        queries.read_table(spark, data_dir / "sf0.01", "documents"), "doc_id", "text"
    )
    assert dict(zip(mix_pdf["doc_id"], mix_pdf["size"])) == {
        doc_id: len(text.encode().split()) for doc_id, text in texts
    }
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()
    assert mix_pdf.groupby("source")["target"].first().sum() == pytest.approx(
        mix_pdf["size"].sum()
    )
    for _, source_pdf in mix_pdf.groupby("source"):
        assert (source_pdf["source_size"] == source_pdf["size"].sum()).all()
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0])
            <= source_pdf["size"].max() / 2 + 1
        )


def test_handles_edge_case_documents(spark, odd_docs, tmp_path):
    mix_df = queries.source_mix(spark, write_corpus(tmp_path, documents=odd_docs))
    assert mix_df.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        mix_df.where("source IS NULL"), "size", "source_size", "target", "taken"
    ) == [
        (0, 60, 180, 0),
        (60, 60, 180, 180),
    ]
    mixture = plan_mixture(odd_docs, {"b": 1}, word_count("text"), F.array("source"))
    assert collect_sorted_rows(mixture.select(odd_docs)) == sorted(
        collect_sorted_rows(odd_docs.where("source = 'b'")) * 3
    )
    assert queries.source_mix(
        spark, write_corpus(tmp_path / "empty", documents=odd_docs.limit(0))
    ).isEmpty()


def test_raises_when_max_patterns_is_exceeded(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="sets of sources"):
        plan_mixture(odd_docs, queries.source_weights, F.lit(1), F.array("source"))
