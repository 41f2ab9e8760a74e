"""Candidate span generation and feature extraction for PII detection, implemented entirely in Spark SQL.

Every regex runs in linear time and constant stack space: it matches only from the start of a run of its characters,
and its group quantifiers are possessive or bounded. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_KINDS = ("email", "ip", "card", "phone")

# Number of context characters on each side of a span.
_BEFORE, _AFTER = 24, 8


def luhn_sql(digits: str) -> str:
    """Build a SQL predicate that tests whether a non-empty digit string passes the Luhn check."""
    doubled = "if(place % 2 = 1, int(digit) * 2 - if(digit > '4', 9, 0), int(digit))"
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> {doubled})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


def prefix_scan_sql(values: str, combine: str) -> str:
    """Build SQL for the running sums or maxima of an array of counts, in log n passes with a doubling stride."""
    strides = (
        f"transform(sequence(0, int(log2(size({values}) + 1))), power -> 1 << power)"
    )
    step = combine.format("value", "coalesce(get(so_far, at - reach), 0)")
    return f"aggregate({strides}, {values}, (so_far, reach) -> transform(so_far, (value, at) -> {step}))"


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost non-overlapping matches of ``pattern`` in texts that match the ``hint`` prefilter.

    If ``rule`` is set, matches that satisfy it are accepted as PII and the rest are dropped. Otherwise,
    matches are classified by the model.
    """

    kind: str
    hint: str
    pattern: str
    rule: str | None = None


_EMAIL_HINT = r"@|[\[(]at|[ \[(]dot"
_DIGIT_HINT = "[0-9]"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        _EMAIL_HINT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "email",
        _EMAIL_HINT,
        rf"(?<![\pL\pN._%+-])[\pL\pN._%+-]++{_AT}[\pL\pN-]++(?:{_DOT}[\pL\pN-]++)++(?<=\pL\pL)(?!@)",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_HINT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_HINT,
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|[\[(]\.[\])])[0-9]{1,3}){3}(?![0-9])",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_HINT,
        r"(?<![0-9A-Za-z:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "card",
        _DIGIT_HINT,
        r"[0-9](?:[ -]?[0-9])++",
        f"length(span.digits) BETWEEN 14 AND 19 AND {luhn_sql('span.digits')}",
    ),
    CandidateGenerator("card", _DIGIT_HINT, r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card",
        _DIGIT_HINT,
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_HINT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(span.digits) BETWEEN 10 AND 15",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_HINT,
        r"(?<![0-9])(?:\+?1[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_HINT,
        r"(?<![0-9])[+(]?[0-9]{1,5}\)?(?:[ ./-][0-9]{1,8}){1,5}(?![0-9])",
    ),
)

# English, French, German and Spanish keywords that tend to precede each PII kind. The None key holds non-PII keywords.
CONTEXT_KEYWORDS = {
    "email": ("mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "login", "adresse"),
    "card": ("card", "visa", "amex", "payment", "carte", "karte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobil", "fax", "tél", "móvil", "handy"),
    None: (
        "order",
        "invoice",
        "version",
        "isbn",
        "serial",
        "total",
        "token",
        "section",
        "build",
        "ticket",
        "sku",
    ),
}


def _regexp_count_sql(pattern: str) -> str:
    return f"regexp_count(span.value, r'{pattern}')"


def _has_keyword_sql(keywords: tuple[str, ...]) -> str:
    return rf"span.before RLIKE r'(?iu)(?<!\pL)(?:{'|'.join(keywords)})'"


# Model features for a span: format features first, then context features.
FEATURES = {
    "generator": "span.generator",
    "length": "length(span.value)",
    "digits": "length(span.digits)",
    "letters": _regexp_count_sql(r"\pL"),
    "spaces": _regexp_count_sql(" "),
    "dots": _regexp_count_sql(r"\."),
    "dashes": _regexp_count_sql("-"),
    "slashes": _regexp_count_sql("/"),
    "colons": _regexp_count_sql(":"),
    "brackets": _regexp_count_sql(r"[()\[\]]"),
    "at_signs": _regexp_count_sql(r"@|[\[(]at[\])]"),
    "spelled_dots": _regexp_count_sql(r"[ \[(]dot[ \])]"),
    "parts_over_255": _regexp_count_sql("25[6-9]|2[6-9][0-9]|[3-9][0-9][0-9]"),
    "has_double_colon": "contains(span.value, '::')",
    "starts_with_plus": "startswith(span.value, '+')",
    "first_digit": "coalesce(try_cast(left(span.digits, 1) AS int), 10)",
    "first_group": "length(regexp_extract(span.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(span.value), '[0-9]+', 0))",
    "holds_year": "span.value RLIKE '(?<![0-9])(?:19|20)[0-9][0-9](?![0-9])'",
    "passes_luhn": f"length(span.digits) BETWEEN 13 AND 19 AND {luhn_sql('span.digits')}",
    "follows_word_part": r"span.before RLIKE r'(?:[\pL\pN_#$€£]|[\pL\pN][.,/-])\z'",
    "precedes_word_part": r"span.after RLIKE r'^(?:[\pL\pN_%]|[.,/-]\pN)'",
    **{
        f"{kind or 'other'}_cue": _has_keyword_sql(keywords)
        for kind, keywords in CONTEXT_KEYWORDS.items()
    },
}


def propose_spans(text: Column) -> Column:
    """Return one struct per generator that matches the text, with its index, its matches and the gaps around them."""
    proposals_by_hint = []
    for hint, generators in groupby(CANDIDATE_GENERATORS, attrgetter("hint")):
        proposals = F.array(
            *(_build_proposal(text, generator) for generator in generators)
        )
        proposals_by_hint.append(F.when(text.rlike(hint), F.flatten(proposals)))
    return F.flatten(F.filter(F.array(*proposals_by_hint), F.isnotnull))


def candidates_sql(proposals_column: str) -> str:
    """Build SQL for an array of ``kind``, ``start``, ``end``, ``by_rule`` and ``features`` from ``propose_spans`` output.

    Spans accepted by a rule bypass the model, so their features are null.
    """
    segment_lengths = "transform(proposal.matches, (value, at) -> length(proposal.gaps[at]) + length(value))"
    spans = f"""
        flatten(transform({proposals_column}, proposal -> transform({prefix_scan_sql(segment_lengths, "{} + {}")}, (stop, at) -> struct(
            proposal.generator,
            proposal.matches[at] AS value,
            regexp_replace(proposal.matches[at], '[^0-9]', '') AS digits,
            stop,
            right(proposal.gaps[at], {_BEFORE}) AS before,
            left(proposal.gaps[at + 1], {_AFTER}) AS after
        ))))"""
    kinds = ", ".join(repr(generator.kind) for generator in CANDIDATE_GENERATORS)
    rules = {
        index: generator.rule
        for index, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.rule
    }
    passes_rule = f"CASE span.generator {' '.join(f'WHEN {index} THEN {rule}' for index, rule in rules.items())} ELSE true END"
    has_rule = f"span.generator IN {tuple(rules)}"
    features = ", ".join(f"least(int({feature}), 255)" for feature in FEATURES.values())
    return f"""
        transform(filter({spans}, span -> {passes_rule}), span -> struct(
            array({kinds})[span.generator] AS kind,
            span.stop - length(span.value) AS start,
            span.stop AS `end`,
            {has_rule} AS by_rule,
            if({has_rule}, NULL, array({features})) AS features
        ))"""


def _build_proposal(text: Column, generator: CandidateGenerator) -> Column:
    """Return an array with the generator's proposal, or an empty array if nothing matches.

    Spark does not return match offsets, so the gaps between matches are included to derive them.
    """
    non_empty = F.filter(
        F.array(F.regexp_extract_all(text, F.lit(generator.pattern), 0)),
        lambda matches: F.size(matches) > 0,
    )
    index = F.lit(CANDIDATE_GENERATORS.index(generator)).alias("generator")
    gaps = F.split(text, generator.pattern).alias("gaps")
    return F.transform(
        non_empty, lambda matches: F.struct(index, matches.alias("matches"), gaps)
    )
