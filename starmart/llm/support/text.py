"""Text batches stored as flat code point arrays, for vectorized character and word operations."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.support.arrays import SpanHasher, lengths_to_offsets, mask_to_spans

# Character classes. Caseless letters and combining marks count as lowercase.
SPACE, PUNCTUATION, SYMBOL, DIGIT, LOWER, UPPER = range(6)
N_CHAR_CLASSES = 6

# Punctuation used in ordinary prose; all other marks are classified as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—…¿¡。、，？"
# Code points beyond the Basic Multilingual Plane (mostly emoji) clip to the last entry, a symbol.
_LOOKUP_TABLE_SIZE = 0x10000


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isdecimal():
        return DIGIT
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return PUNCTUATION if character in _PROSE_PUNCTUATION else SYMBOL


_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(_LOOKUP_TABLE_SIZE)], np.uint8
)
_CASE_BITS = np.array(
    [code ^ ord(chr(code).lower()[0]) for code in range(_LOOKUP_TABLE_SIZE)], np.uint16
)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, with a newline appended."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string column, treating nulls as empty strings."""
        texts = column.fill_null("").to_pylist()
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        return cls(codes, lengths_to_offsets([len(text) + 1 for text in texts]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def strings(self) -> list[str]:
        joined = self.codes.tobytes().decode("utf-32-le")
        return [joined[start : end - 1] for start, end in pairwise(self.bounds)]

    def kinds(self) -> np.ndarray:
        return _CHAR_CLASS_TABLE.take(self.codes, mode="clip")

    def lower(self) -> np.ndarray:
        return self.codes ^ _CASE_BITS.take(self.codes, mode="clip")

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` that fall in each text. ``positions`` must be sorted."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted."""
        return np.repeat(np.arange(len(self)), self.count(positions))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-character ``values`` within each text."""
        return np.add.reduceat(values, self.bounds[:-1], dtype=np.float64)


def spaced_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on whitespace and return the lowercased word hashes and the word count per text."""
    starts, ends = mask_to_spans(texts.kinds() != SPACE)
    return SpanHasher(texts.lower())(starts, ends), texts.count(starts)
