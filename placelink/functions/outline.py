"""A name similarity prefilter that is cheap enough to use in a join condition.

The lengths, shared characters and common prefix of two names give an upper bound on their Jaro-Winkler
similarity. The bound is computed from a four-number signature of each name. It prunes over 90% of
unrelated pairs with no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions.similarity import PREFIX_LENGTH, PREFIX_WEIGHT

# Frequent characters get more bits. Any layout gives a valid bound, but one that fits the data is tighter.
_CHAR_LAYOUT = "0   AAAABBCCDDEEEEEFGHIIIIJKLLLMMNNNOOOPPQRRRRSSSTTTUUUVVWXYZ"
_POSITION_BY_CHAR_CODE = ", ".join(
    str(max(_CHAR_LAYOUT.find(chr(code)), 0)) for code in range(128)
)

# ``letters`` is a bitmask in which each character sets the first unset bit at or above its layout position.
# Shared characters set the same bits in both names, so any other bit indicates an unmatched character.
_NAME_SIGNATURE_EXPRS = {
    "length": "double(length(name_cleaned))",
    "first": "ascii(name_cleaned)",
    "second": "ascii(substr(name_cleaned, 2, 1))",
    "letters": f"""aggregate(
        split(name_cleaned, ''), 0L,
        (bits, letter) -> (bits | (bits + shiftleft(1L, array({_POSITION_BY_CHAR_CODE})[ascii(letter) & 127]))) & {2**62 - 1}
    )""",
}


def with_name_signature(stores_df: DataFrame) -> DataFrame:
    """Add the signature columns for ``name_cleaned``."""
    return stores_df.selectExpr(
        "*", *(f"{expr} AS {column}" for column, expr in _NAME_SIGNATURE_EXPRS.items())
    )


def drop_name_signatures(pairs_df: DataFrame) -> DataFrame:
    """Drop the signature columns from both sides of each pair."""
    return pairs_df.drop(
        *(
            f"{side}_{column}"
            for side in ("left", "right")
            for column in _NAME_SIGNATURE_EXPRS
        )
    )


def passes_similarity_prefilter(min_similarity: int) -> Column:
    """Return false only if a pair's signatures prove that its name similarity is below ``min_similarity``."""
    max_matches = """least(
        left_length - bit_count(left_letters & ~right_letters), right_length - bit_count(right_letters & ~left_letters)
    )"""
    max_prefix = f"if(left_first != right_first, 0, if(left_second != right_second, 1, {PREFIX_LENGTH}))"
    max_distance = 1 - min_similarity / 100 + 1e-6
    # (1 - Jaro) * (1 - prefix bonus) <= max_distance, cross-multiplied to avoid division by zero on empty names.
    return F.expr(
        f"""((2 * left_length * right_length - {max_matches} * (left_length + right_length))
            * (1 - {PREFIX_WEIGHT}D * {max_prefix}) <= {3 * max_distance}D * left_length * right_length) IS NOT FALSE"""
    )
