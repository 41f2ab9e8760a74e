"""Synthetic labelled sentences for training the PII span model on corpora without annotations.

Each sentence contains one random value in a known format, either PII or a hard negative that resembles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.pii_candidates import CONTEXT_KEYWORDS, luhn_sql

# Characters for each template placeholder. C is a valid Luhn check digit and W an invalid one; the rest are literals.
ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "L": "abcdefghijklmnopqrstuvwxyz",
    "H": "0123456789abcdef",
}

PERSONAL_FORMATS = {
    "email": (
        "LLLL.LLLLL@LLLLLL.com",
        "LLéLL##@LLLL#.LLLLL.fr",
        "LLLLL @ LLLLLL.org",
        "LLLL [at] LLLLL [dot] com",
        "LLLLLL(at)LLLL.de",
        "LLLL.LL at LLLLL dot net",
    ),
    "ip": (
        "1##.N#.1##.N",
        "N#.1##.N#.1##",
        "1##[.]N#[.]N[.]1##",
        "2HHH:HHH::HHHH:H",
        "2HHH:HHHH:HH:0:HHHH:HHH:HHHH:HHHH",
    ),
    "card": (
        "4##############C",
        "5##############C",
        "4###########C",
        "4###.####.####.###C",
        "37## ###### ####C",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N## #######",
        "0N# #### ####",
        "+N# N## ### ###",
        "+N# N ## ## ## ##",
        "00N# N# #### ####",
    ),
}

# Formats that are PII only after a matching context keyword: bare numbers, and card numbers that fail the Luhn check.
AMBIGUOUS_FORMATS = {
    "card": ("N##############W", "4##############W"),
    "phone": ("N##N######", "N## ### ###", "N##-####", "N## N## ####"),
}

# Non-PII values such as dates, times, versions, amounts, ranges, ISBNs, part numbers and hashes.
HARD_NEGATIVE_FORMATS = (
    "20##-0N-1#",
    "1#/0N/20##",
    "0N.0N.19##",
    "0N-1#-20## 1#",
    "1#:3#:5#",
    "19##-20##",
    "#.#.#",
    "vN.#.##.#",
    "#.#.#.#.##",
    "N#.9##.7##.#",
    "N#.##",
    "#.########",
    "N ### ###",
    "N#.###.###",
    "$N## ### ###",
    "# # ## # ##",
    "N#-N##",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "N### #### #### ###W",
    "LL-N##-N##-####",
    "N##-N##-####-##",
    "HHa##########bHH",
    "##########cHHHHH",
    "HHHHd##########",
    "He##############f",
    "HH:HH:HH:HH:HH:HH",
    "LLLLLL at LLLLLL.com",
    "LL at LLL.LLLL##.org",
    "20## at LLLLLLLLL.LL.fr",
)

# Template for the filler words around a value, and the separators placed before and after the value.
_WORDS = "LLLLLL LLL LLLL"
_LEAD_INS = (" ", " ", ": ", ", ", ". ", " is ")
_LEAD_OUTS = (" ", " ", ". ", ", ", ") ")


def generate_synthetic_examples(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate ``num_rows`` deterministic examples with ``text`` and its ground-truth ``spans``."""
    cases = [
        (kind, template, "always")
        for kind, templates in PERSONAL_FORMATS.items()
        for template in templates
    ]
    cases += [
        (kind, template, "cued")
        for kind, templates in AMBIGUOUS_FORMATS.items()
        for template in templates
    ] * 2
    cases += [(None, template, "never") for template in HARD_NEGATIVE_FORMATS]
    cases_sql = ", ".join(
        f"struct('{kind}' AS kind, '{template}' AS shape, '{pii_rule}' AS personal, array{CONTEXT_KEYWORDS[kind]} AS cues)"
        for kind, template, pii_rule in cases
    )
    cases_df = spark.range(num_rows).selectExpr(
        "id",
        f"inline(array(array({cases_sql})[int(id % {len(cases)})]))",
        "pmod(hash(id, 'cued'), 5) < 2 AS is_cued",
    )
    keyword_sql = f"if(is_cued, ' ' || {_random_choice_sql('cues', 'cue')}, '')"
    sentences_df = cases_df.withColumn(
        "draft", F.expr(_fill_template_sql("shape", "value"))
    ).selectExpr(
        "kind",
        "personal = 'always' OR personal = 'cued' AND is_cued AS is_personal",
        f"{_fill_template_sql(repr(_WORDS), 'before')} || {keyword_sql} || {_random_choice_sql(f'array{_LEAD_INS}', 'lead-in')} AS before",
        f"{_fill_check_digit_sql('draft')} AS value",
        f"{_random_choice_sql(f'array{_LEAD_OUTS}', 'lead-out')} || {_fill_template_sql(repr(_WORDS), 'after')} AS after",
    )
    span_sql = "struct(kind, length(before) AS start, length(before || value) AS `end`)"
    return sentences_df.selectExpr(
        "before || value || after AS text",
        f"if(is_personal, array({span_sql}), array()) AS spans",
    )


def _random_choice_sql(array_sql: str, salt: str, position_sql: str = "0") -> str:
    """Build SQL that picks an array element by hashing the row id, salt and position."""
    return f"{array_sql}[pmod(hash(id, '{salt}', {position_sql}), size({array_sql}))]"


def _fill_template_sql(template_sql: str, salt: str) -> str:
    alphabets_sql = ", ".join(
        f"{placeholder!r}, {alphabet!r}" for placeholder, alphabet in ALPHABETS.items()
    )
    random_char_sql = _random_choice_sql(
        f"split(coalesce(map({alphabets_sql})[symbol], symbol), '')", salt, "at"
    )
    return f"array_join(transform(split({template_sql}, ''), (symbol, at) -> {random_char_sql}), '')"


def _fill_check_digit_sql(value_sql: str) -> str:
    candidates_sql = f"transform(sequence(0, 9), last -> regexp_replace({value_sql}, '[CW]$', string(last)))"
    is_valid_sql = luhn_sql("regexp_replace(number, '[^0-9]', '')")
    first_match_sql = f"filter({candidates_sql}, number -> ({is_valid_sql}) = endswith({value_sql}, 'C'))[0]"
    return f"if({value_sql} RLIKE '[CW]$', {first_match_sql}, {value_sql})"
