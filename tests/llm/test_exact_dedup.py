"""Tests that exact deduplication with heavy-hitter splitting matches a plain group-by."""

import duckdb
import pytest

from placelink.llm import queries
from placelink.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_groups,
    find_heavy_hitters,
)
from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows


def reference_exact_duplicates(docs):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", docs.toArrow())
            .sql(queries.EXACT_DUPLICATES_SQL)
            .to_arrow_table()
        )


@pytest.fixture(scope="module")
def skewed_docs(spark):
    """Documents where a third differ only in whitespace and every other text occurs once or twice."""
    separators = (" ", "\n", " \t ", "\x0b\x0c\r")
    return create_documents_df(
        spark,
        (
            f"text {n // 2}" if n % 3 else f"the{separators[n % 4]}same"
            for n in range(900)
        ),
    )


@pytest.mark.parametrize(
    "heavy_share",
    [0.5, 0.1, 0.001],
    ids=["none heavy", "one heavy", "all copies heavy"],
)
def test_results_are_independent_of_heavy_hitter_threshold(skewed_docs, heavy_share):
    expected = reference_exact_duplicates(skewed_docs)
    assert_same_rows(
        find_exact_groups(skewed_docs, heavy_share=heavy_share).toArrow(), expected
    )
    deduplicated_ids = collect_sorted_rows(
        drop_exact_duplicates(skewed_docs, heavy_share=heavy_share), "doc_id"
    )
    assert deduplicated_ids == sorted(zip(set(expected["keep_id"].to_pylist())))


def test_find_heavy_hitters_excludes_false_positives(spark):
    digests_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 1, 'hot', string(id)) AS digest"
    )
    assert collect_sorted_rows(find_heavy_hitters(digests_df, 0.05)) == [
        ("hot", 1, 1000)
    ]


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    result_df = queries.exact_duplicates(spark, data_dir / "sf0.01")
    assert_same_rows(
        result_df.toArrow(),
        reference_exact_duplicates(
            queries.read_table(spark, data_dir / "sf0.01", "documents")
        ),
    )
    assert "Python" not in executed_plan(result_df)


def test_handles_edge_case_documents(odd_docs):
    groups = collect_sorted_rows(
        find_exact_groups(odd_docs)
        .filter("group_size > 1 OR doc_id IS NULL")
        .drop("text_sha256")
    )
    assert groups == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        *[(10, 10, 4, True)] * 2,
        (11, 10, 4, False),
        (None, 10, 4, False),
        (None, None, 1, True),
    ]
    duplicate_predicate = "doc_id IN (2, 11) OR doc_id IS NULL AND source = 'a'"
    assert collect_sorted_rows(drop_exact_duplicates(odd_docs)) == collect_sorted_rows(
        odd_docs.filter(f"({duplicate_predicate}) IS NOT TRUE").distinct()
    )
    assert (
        find_exact_groups(odd_docs.limit(0)).isEmpty()
        and drop_exact_duplicates(odd_docs.limit(0)).isEmpty()
    )
