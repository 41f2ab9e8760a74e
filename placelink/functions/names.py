"""Store name normalization."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.config import STOP_WORDS

# Matches anything except ASCII letters, digits and spaces. The equivalent character class written
# with ranges is ten times slower on Java 17 when several tasks use it concurrently.
_SYMBOLS = r"[^\p{Alnum} ]+"

# No code point at or above this value decomposes into an ASCII letter or digit.
_END_OF_ACCENTED_LETTERS = 0x2200


def clean_name(name: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Clean a name for comparison, producing uppercase ASCII without symbols or stop words.

    Stop word removal is case-sensitive and keeps the surrounding spaces, and accented letters
    are dropped. Stored hashes depend on both behaviors; ``normalize_name`` is the more lenient alternative.
    """
    alphanumeric = F.regexp_replace(name, _SYMBOLS, "")
    single_spaced = F.regexp_replace(alphanumeric, " {2,}", " ")
    return F.upper(
        F.trim(F.regexp_replace(single_spaced, _build_word_regex(stop_words), ""))
    )


def normalize_name(
    name: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Normalize accents, case, hyphens and whitespace, and remove symbols and stop words."""
    unaccented = F.translate(name, *_build_accent_map())
    separated = F.regexp_replace(unaccented, "[-\t\N{NO-BREAK SPACE}]", " ")
    alphanumeric = F.upper(F.regexp_replace(separated, _SYMBOLS, ""))
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(alphanumeric, _build_word_regex(stop_words), ""),
            " {2,}",
            " ",
        )
    )


def words(cleaned_name: Column | str) -> Column:
    """Split a cleaned name into non-empty words, preserving order and duplicates."""
    return F.array_remove(F.split(cleaned_name, " "), "")


def trigrams(cleaned_name: Column | str) -> Column:
    """Return the distinct character trigrams of a cleaned name, including spaces."""
    return F.array_distinct(F.regexp_extract_all(cleaned_name, F.lit("(?=(...))"), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard index of two arrays of distinct elements, or null if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def _build_word_regex(terms: Sequence[str]) -> str:
    return rf"\b(?:{'|'.join(map(re.escape, terms))})\b"


@cache
def _build_accent_map() -> tuple[str, str]:
    """Build the ``translate`` arguments that map characters to the ASCII base letter of their NFD decomposition."""
    characters = map(chr, range(0x80, _END_OF_ACCENTED_LETTERS))
    base_chars = {char: unicodedata.normalize("NFD", char)[0] for char in characters}
    accent_map = {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and base.isalnum()
    }
    return "".join(accent_map), "".join(accent_map.values())
