"""Tests that approximate queries stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from placelink.functions.minhash import choose_lsh_params
from placelink.queries.diagnostics import approx_similar_names
from placelink.queries.reviews import approx_candidate_quantiles
from placelink.queries.source_quality import (
    approx_distinct_profile,
    approx_frequent_words,
)
from tests.support import run_sql


@pytest.fixture(scope="module")
def listings(folder):
    sql = """WITH listings AS ${listed_stores}
        SELECT *, date_trunc('week', updated_at)::DATE AS week FROM ${describe_listings}"""
    return run_sql(sql, folder).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, folder, listings):
    dated_rows = [row for row in listings if row["week"]]
    estimates = approx_distinct_profile(spark, str(folder)).collect()
    assert len(estimates) == 3 * len(
        {(row["source"], row["week"]) for row in dated_rows}
    )
    for source, week, measure, weekly_count, cumulative_count in estimates:
        rows_to_date = [
            row
            for row in dated_rows
            if row["source"] == source
            and row["week"] <= week
            and row[measure] is not None
        ]
        assert cumulative_count == pytest.approx(
            len({row[measure] for row in rows_to_date}), rel=0.05, abs=2
        )
        assert weekly_count == pytest.approx(
            len({row[measure] for row in rows_to_date if row["week"] == week}),
            rel=0.05,
            abs=2,
        )


def test_frequent_words_include_all_heavy_hitters_and_exclude_rare_words(
    spark, folder, listings
):
    estimates = approx_frequent_words(spark, str(folder)).collect()
    for source in ("GI", "TH"):
        names = [
            row["name_cleaned"] or "" for row in listings if row["source"] == source
        ]
        counts = Counter(" ".join(names).split())
        total, estimates_by_word = counts.total(), {
            row.word: row for row in estimates if row.source == source
        }
        assert {
            word for word, count in counts.items() if count >= 0.005 * total
        } <= set(estimates_by_word)
        for word, row in estimates_by_word.items():
            assert row.total_words == total and counts[word] >= 0.004 * total
            assert row.estimated_count == pytest.approx(counts[word], abs=0.001 * total)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = """WITH prepared AS ${first_prepared}, pairs AS ${same_cell_pairs}
        SELECT (match_score > 80) IS TRUE AS accepted, distance_meters, name_similarity FROM ${score_pairs}"""
    pairs = run_sql(sql, folder).to_pandas()
    estimates = approx_candidate_quantiles(spark, str(folder)).collect()
    assert len(estimates) == 24
    for accepted, measure, percent, value, value_count in estimates:
        values = pairs[pairs.accepted == accepted][measure].dropna()
        assert value_count == len(values) and np.isclose(values, value).any()
        assert (
            100 * (values < value - 1e-6).mean() - 0.5
            <= percent
            <= 100 * (values <= value + 1e-6).mean() + 0.5
        )


@pytest.mark.parametrize("names", [0, 10**3, 10**6, 10**9])
def test_lsh_params_meet_target_recall_and_limit_random_collisions(names):
    bands, hashes_per_band = choose_lsh_params(names, min_jaccard=0.7, recall=0.97)
    assert 1 - (1 - 0.7**hashes_per_band) ** bands >= 0.97
    assert names * (1 / 3) ** hashes_per_band <= 100


def test_name_search_recall_is_at_least_ninety_percent(spark, folder, listings):
    trigrams = {}
    probes = set()
    candidates = defaultdict(set)
    for row in listings:
        if len(name := row["name_cleaned"] or "") >= 3:
            trigrams[name] = {name[start : start + 3] for start in range(len(name) - 2)}
            if row["position_status"] == "USABLE":
                candidates["TH" if row["source"] == "GI" else "GI"].add(name)
            else:
                probes.add((row["source"], name))

    def jaccard(a, b):
        return len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])

    rows = approx_similar_names(spark, str(folder)).collect()
    matches = {(row.source, row.name_cleaned): row for row in rows}
    assert len(matches) == len(rows) and set(matches) <= probes
    for source, name, candidate, similarity in rows:
        assert (
            candidate in candidates[source]
            and similarity == jaccard(name, candidate) >= 0.7
        )

    hits = []
    for source, name in probes:
        if name in candidates[source]:
            assert matches[source, name].candidate_name_cleaned == name
        elif (
            max_similarity := max(jaccard(name, other) for other in candidates[source])
        ) >= 0.7:
            hits.append(
                (source, name) in matches
                and matches[source, name].jaccard == max_similarity
            )
    assert len(hits) > 10 and np.mean(hits) >= 0.9
