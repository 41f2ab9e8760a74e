"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placelink.llm.batches import to_binary_array, flatten_bytes

# The pre-tokenization regex of byte-level BPE vocabularies, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Code points with the Unicode White_Space property, which defines whitespace in the pattern.
WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class Pretokenizer:
    """Vectorized implementation of ``SPLIT_PATTERN`` for batches of texts.

    Whether a match starts at a character depends only on that character's neighbours, so array
    comparisons find the same words as a regex engine without allocating a Python object per word.
    """

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
        )
        all_chars = to_binary_array(utf8_bytes, _character_starts(utf8_bytes)).cast(
            pa.string()
        )
        self._classes = np.full(len(code_points), _OTHER, np.uint8)
        self._classes[np.asarray(pc.utf8_is_alpha(all_chars))] = _LETTER
        self._classes[np.asarray(pc.utf8_is_numeric(all_chars))] = _NUMBER
        self._classes[WHITE_SPACE] = _SPACE

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat array of all UTF-8 words in input order, and each text's offsets into that array."""
        utf8_bytes, text_offsets = flatten_bytes(texts)
        char_offsets = _character_starts(utf8_bytes)
        code_points = np.frombuffer(
            utf8_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_offsets = char_offsets[
            self._word_starts(code_points, np.searchsorted(char_offsets, text_offsets))
        ]
        return to_binary_array(
            utf8_bytes, word_offsets
        ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    def _word_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return the character offset of each word, followed by the end offset."""
        char_classes = self._classes.take(code_points)
        continues_text = np.ones(len(code_points) + 1, bool)
        continues_text[text_starts] = False

        is_word_start = ~continues_text
        ends_whitespace_run = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & continues_text[1:-1]
        )
        is_word_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= ends_whitespace_run

        apostrophe_positions = np.flatnonzero(
            (code_points == ord("'")) & is_word_start[:-1]
        )
        for suffix in CONTRACTIONS:
            matches = apostrophe_positions
            for offset, letter in enumerate(suffix, 1):
                matches = matches[continues_text[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        return np.flatnonzero(is_word_start)


def _character_starts(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.append(utf8_bytes & 0xC0 != 0x80, True))
