"""Tests that PII rules match reference regexes and the model detects what they miss. All data is synthetic."""

import hashlib
import re
from random import Random

import pytest

from placelink.llm import queries
from placelink.llm.pii import detect_pii, fit_span_model, redact
from placelink.llm.pii_candidates import PII_KINDS
from placelink.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import executed_plan, collect_sorted_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark, queries.SPAN_EXAMPLES))


def test_rules_match_reference_regexes_on_fuzzed_text(spark, model):
    rng = Random(1)
    fragments = [
        *"  ..-+@_()\n0129aé\U0001f600",
        "a@b.co",
        "1.2.",
        "255",
        "000256",
        "+1 555",
        "4111111111111111",
    ]
    docs = create_documents_df(
        spark,
        ("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)),
    )
    detected_kinds = set()
    for row in detect_pii(docs, model).collect():
        assert [span[:3] for span in row.spans if span.by_rule] == reference_spans(
            row.text
        )
        detected_kinds.update(span.kind for span in row.spans if span.by_rule)
    assert detected_kinds == set(PII_KINDS)


def test_model_redacts_pii_missed_by_rules_and_ignores_hard_negatives(spark, model):
    redactions = {
        "\U0001f600 write to ana [at] example [dot] org today": "\U0001f600 write to <EMAIL> today",
        "from zoé.b@example.com, thanks": "from <EMAIL>, thanks",
        "ring (202) 555-0143 or +1 (202) 555-0188.": "ring <PHONE> or <PHONE>.",
        "Phone: 2025550143": "Phone: <PHONE>",
        "mistyped card 4539148803436468": "mistyped card <CARD>",
        "find me at zoé.b@example.com": "find me at <EMAIL>",
        "both +1 (202) 555-0143 4111111111111111 at once": "both <PHONE> <CARD> at once",
        "seen from 2001:db8::8a2e:7334 and 192.0.2.1": "seen from <IP> and <IP>",
    }
    hard_negatives = [
        "Order 2025550143 was shipped on 2024-03-07 at 18:35:38.",
        "Version 3.10.2 costs 1 299 000, see ISBN 978-3-16-148410-0.",
        "The parcel 4539148803436468 left at 192.0.2",
        "It is available at example.com since 1998-2004.",
        'token = "a3a1b97e25e5c2025550143d08a6b96b1869b"',
    ]
    expected = redactions | dict(zip(hard_negatives, hard_negatives))
    assert (
        dict(
            collect_sorted_rows(
                redact(detect_pii(create_documents_df(spark, expected), model)),
                "text",
                "redacted",
            )
        )
        == expected
    )


def test_recall_and_false_positive_rate_on_holdout_set(spark, model):
    holdout_df = generate_synthetic_examples(
        spark, queries.SPAN_EXAMPLES + 2000
    ).offset(queries.SPAN_EXAMPLES)
    rows = detect_pii(holdout_df.withColumnRenamed("spans", "truth"), model).collect()
    true_positives = [
        tuple(row.truth[0]) in [span[:3] for span in row.spans]
        for row in rows
        if row.truth
    ]
    false_positives = [
        any(not span.by_rule for span in row.spans) for row in rows if not row.truth
    ]
    assert sum(true_positives) >= 0.97 * len(true_positives) and sum(
        false_positives
    ) <= 0.01 * len(false_positives)


def test_query_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, data_dir
):
    result_df = queries.personal_data(spark, data_dir / "sf0.01")
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir / "sf0.01", "documents"),
            "doc_id",
            "text",
        )
    )
    for doc_id, *counts, digest, spans in collect_sorted_rows(result_df):
        expected = [
            "{}:{}:{}".format(*span) for span in reference_spans(texts.pop(doc_id))
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))
    assert not texts and not re.search("Python|Exchange", executed_plan(result_df))


def test_handles_edge_case_documents(spark, odd_docs, model):
    redacted = collect_sorted_rows(
        redact(detect_pii(odd_docs, model)), "redacted", "row"
    )
    assert redacted == sorted((text or "", "mine") for _, text, _ in EDGE_CASE_ROWS)
    long_texts = [
        "1 " * 200_000,
        f"{'a' * 200_000}@",
        f"a@b{'.c' * 200_000}",
        "192.0.2.1, " * 20_000,
    ]
    span_counts_df = detect_pii(
        create_documents_df(spark, long_texts), model
    ).selectExpr("doc_id", "size(spans)")
    assert collect_sorted_rows(span_counts_df) == [(0, 0), (1, 0), (2, 1), (3, 20_000)]
    assert detect_pii(odd_docs.limit(0), model).isEmpty()


def test_untrained_model_yields_only_rule_based_spans(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    detected_df = detect_pii(
        create_documents_df(spark, ["(202) 555-0143 a@example.com"]), untrained_model
    )
    assert collect_sorted_rows(redact(detected_df), "redacted") == [
        ("(202) 555-0143 <EMAIL>",)
    ]
