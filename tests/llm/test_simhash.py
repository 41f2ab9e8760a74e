"""Tests that SimHash fingerprints and near-duplicate groups match brute-force references."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from placelink.llm import queries
from placelink.llm.golay import MAX_DISTANCE, GolayKeys
from placelink.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_simhash_groups,
)
from placelink.runtime import create_local_dataframe
from tests.llm.corpus import create_documents_df, generate_text, connected_components
from tests.support import executed_plan, collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(len(fingerprints), edges)


def flip_random_bits(rng, fingerprint, num_bits):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("distance", range(MAX_DISTANCE + 1))
def test_near_duplicate_pairs_share_a_bucket_in_their_first_table(distance, wide):
    rng = Random(distance)
    keys = GolayKeys(distance, wide)
    originals = [rng.getrandbits(64) for _ in range(3000)]
    perturbed = [
        flip_random_bits(
            rng, fingerprint, rng.choice([distance, rng.randint(0, distance)])
        )
        for fingerprint in originals
    ]
    collisions = set(zip(*keys.of(to_signed_int64(originals)))) & set(
        zip(*keys.of(to_signed_int64(perturbed)))
    )
    pair_indices, buckets = np.array(list(collisions)).T
    reported_indices = pair_indices[
        keys.is_first_table(
            buckets,
            (to_signed_int64(originals) ^ to_signed_int64(perturbed))[pair_indices],
        )
    ]
    assert set(reported_indices) == set(range(len(originals)))


@pytest.mark.parametrize(
    ("wide", "most_keys", "most_shared"), [(False, 60, 1e-4), (True, 180, 3e-6)]
)
def test_random_fingerprints_have_low_key_collision_rate(wide, most_keys, most_shared):
    rng, count = Random(0), 20_000
    _, buckets = GolayKeys(4, wide).of(
        to_signed_int64([rng.getrandbits(64) for _ in range(count)])
    )
    bucket_sizes = np.unique_counts(buckets).counts
    assert (
        len(buckets) < most_keys * count
        and (bucket_sizes * (bucket_sizes - 1)).sum() < most_shared * count**2
    )


@pytest.mark.parametrize(
    "part_rows", [2048, 16], ids=["whole buckets", "split buckets"]
)
def test_grouping_matches_brute_force_for_dense_cluster_chain_and_near_misses(
    spark, part_rows
):
    rng = Random(3)
    fingerprints = [
        flip_random_bits(rng, 2**63 + 12345, rng.randint(0, 7)) for _ in range(500)
    ]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], rng.choice([3, 4, 4, 4, 5]))
        )
    rng.shuffle(fingerprints)
    fingerprints_df = create_local_dataframe(
        spark, enumerate(to_signed_int64(fingerprints).tolist()), "id long, node long"
    )
    grouped_df = group_fingerprints(fingerprints_df, GolayKeys(4), part_rows)
    assert collect_sorted_rows(grouped_df, "id", "component_id") == list(
        enumerate(reference_components(fingerprints))
    )


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *collect_sorted_rows(
            queries.read_table(spark, data_dir / "sf0.001", "documents"),
            "doc_id",
            "text",
        )
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        (ids[root] for root in reference_components(fingerprints)),
    )
    assert collect_sorted_rows(
        queries.simhash_duplicates(spark, data_dir / "sf0.001")
    ) == list(expected)


def test_drops_near_duplicate_and_shuffles_text_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            session,
            [
                generate_text(1, 3000),
                generate_text(2, 3000),
                f"{generate_text(1, 3000).upper()} the end",
            ],
        )
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,)]
    assert (
        executed_plan(deduplicated_df).partition("LocalTableScan")[0].count("Exchange")
        == 1
    )


def test_handles_edge_case_documents(odd_docs):
    groups = collect_sorted_rows(find_simhash_groups(odd_docs))
    expected = to_signed_int64(
        [
            reference_fingerprint(text)
            for (text,) in collect_sorted_rows(odd_docs, "text")
        ]
    )
    assert sorted(fingerprint for _, fingerprint, _ in groups) == sorted(expected)
    assert [
        (doc_id, component_id)
        for doc_id, _, component_id in groups
        if doc_id != component_id
    ] == [(2, 1), (3, 1), (6, 5), (11, 10), (None, 10)]
    duplicate_predicate = "doc_id IN (2, 3, 6, 11) OR doc_id IS NULL AND source = 'a'"
    assert collect_sorted_rows(drop_near_duplicates(odd_docs)) == collect_sorted_rows(
        odd_docs.filter(f"({duplicate_predicate}) IS NOT TRUE").distinct()
    )
    assert find_simhash_groups(odd_docs.limit(0)).isEmpty()
