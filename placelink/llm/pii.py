"""PII detection and redaction using only Spark SQL functions, row by row and without a shuffle.

Strict rules accept well-formed emails, IP addresses, card and phone numbers. Looser generators propose many
more candidate spans, which may overlap, and boosted trees classify those by their format and context.

Every input row produces one output row. Null text is treated as empty, texts of any length are searched
in full, and an output column replaces any input column of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.boosting import Tree, fit_trees, margin_sql, predict_margins
from placelink.llm.documents import pack_columns, unpack_columns, sanitize_text
from placelink.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    candidates_sql,
    propose_spans,
    prefix_scan_sql,
)
from placelink.llm.training import Calibration

MAX_CANDIDATES = 20_000
MIN_PRECISION = 0.99

# Texts are split into this many folds, one of which is held out from training for calibration.
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, a calibration from log odds to probability, and a threshold per PII kind."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]


def fit_span_model(
    annotated: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    min_precision: float = MIN_PRECISION,
    n_trees: int = 30,
    depth: int = 5,
) -> SpanModel:
    """Train on at most ``max_candidates`` candidates from rows with ``text`` and ground-truth ``spans``.

    ``spans`` is an array of ``kind``, ``start`` and ``end``. Candidates that overlap a ground-truth span of the
    same kind without matching it exactly are ambiguous and are excluded. Each kind's threshold is the lowest
    probability, at least 0.5, at which held-out candidates reach ``min_precision``.
    """
    candidates = _with_candidates(annotated, "text").selectExpr(
        "xxhash64(text) AS draw",
        "coalesce(row.spans, array()) AS truth",
        "explode(filter(candidates, span -> NOT span.by_rule)) AS span",
    )
    is_exact_match = "exists(truth, t -> t.kind = span.kind AND t.start = span.start AND t.end = span.end)"
    overlaps = "exists(truth, t -> t.kind = span.kind AND t.start < span.end AND span.start < t.end)"
    labelled = candidates.filter(f"{is_exact_match} OR NOT {overlaps}").selectExpr(
        "draw", "span.*", f"{is_exact_match} AS label"
    )
    sample = labelled.orderBy("draw", "start", "features").take(max_candidates)

    features = np.array([row.features for row in sample], int).reshape(
        -1, len(FEATURES)
    )
    labels, kinds = np.array([row.label for row in sample], float), np.array(
        [row.kind for row in sample], str
    )
    held_out = np.array([row.draw % _CALIBRATION_FOLDS == 0 for row in sample], bool)
    trees = fit_trees(
        features[~held_out], labels[~held_out], n_trees, depth, learning_rate=0.4
    )
    margins, labels, kinds = (
        predict_margins(trees, features[held_out])[:, None],
        labels[held_out],
        kinds[held_out],
    )
    calibration = Calibration.fit(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = {
        kind: _choose_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def detect_pii(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column: an array of ``kind``, ``start``, ``end``, ``by_rule`` and ``probability``.

    Spans are sorted by start, then in ``PII_KINDS`` order. Spans accepted by a rule are always kept; spans
    accepted by the model are kept unless they are contained in another span.
    """
    margin = margin_sql(model.trees, "span.features")
    log_odds = f"{model.calibration.intercept!r}D + {float(model.calibration.weights[0])!r}D * ({margin})"
    scored = f"""
        transform(candidates, span -> struct(
            span.start,
            -span.end AS longer_first,
            NOT span.by_rule AS rules_first,
            span.kind,
            span.end,
            span.by_rule,
            if(span.by_rule, 1D, 1 / (1 + exp(-({log_odds})))) AS probability
        ))"""
    thresholds = ", ".join(
        f"{kind!r}, {threshold!r}D" for kind, threshold in model.thresholds.items()
    )
    accepted = f"sort_array(filter({scored}, span -> span.by_rule OR span.probability > map({thresholds})[span.kind]))"

    with_preceding_end = f"zip_with(accepted, {_max_preceding_end_sql('accepted')}, (span, reach) -> struct(span, reach))"
    outermost = f"filter({with_preceding_end}, each -> each.span.by_rule OR each.span.end > each.reach).span"
    sort_key = f"span.start, array_position(array{PII_KINDS}, span.kind) AS kind_order"
    result = "struct(span.kind, span.start, span.end, span.by_rule, span.probability) AS result"
    spans = f"sort_array(transform({outermost}, span -> struct({sort_key}, {result}))).result"
    return unpack_columns(
        _with_candidates(docs, text_column).withColumn("accepted", F.expr(accepted)),
        spans=F.expr(spans),
    )


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``redacted`` column: the text with each span in ``spans`` replaced by a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. The rest of the text is unchanged.
    """
    # Slicing a string at a code point scans it from the start, so split the text into characters once.
    characters = F.when(F.size("spans") > 0, F.split(sanitize_text(text_column), ""))
    rows = pack_columns(
        docs,
        text=sanitize_text(text_column),
        spans=F.col("spans"),
        characters=characters,
    )
    prefix_and_tag = "array_join(slice(characters, reach + 1, span.start - reach), '') || '<' || upper(span.kind) || '>'"
    segments = f"zip_with(spans, {_max_preceding_end_sql('spans')}, (span, reach) -> if(span.start < reach, '', {prefix_and_tag}))"
    suffix = "slice(characters, array_max(spans.end) + 1, size(characters))"
    return unpack_columns(
        rows,
        redacted=F.expr(
            f"if(characters IS NULL, text, array_join({segments} || {suffix}, ''))"
        ),
    )


def _with_candidates(docs: DataFrame, text_column: str) -> DataFrame:
    rows = pack_columns(docs, text=sanitize_text(text_column)).withColumn(
        "proposals", propose_spans(F.col("text"))
    )
    return rows.withColumn("candidates", F.expr(candidates_sql("proposals")))


def _max_preceding_end_sql(spans: str) -> str:
    """Build SQL that returns, for each span in a sorted array, the maximum end offset of the preceding spans."""
    previous_ends = (
        f"transform({spans}, (span, at) -> coalesce(get({spans}, at - 1).end, 0))"
    )
    return prefix_scan_sql(previous_ends, "greatest({}, {})")


def _choose_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        accepted_labels = labels[probabilities > threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return float(threshold)
    return 1.0
