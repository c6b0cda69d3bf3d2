"""Normalize texts to templates: token sequences in which numbers, names and units are typed slots.

"Tom ran 12 km" and "Mary Ann ran 7.5 miles" both become ``NAME ran NUMBER UNIT``. Case,
punctuation and spacing are ignored. Each slot keeps a hash of its original value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    SpanHasher,
    mix64,
    mask_to_spans,
)
from starmart.llm.support.text import DIGIT, LOWER, UPPER, TextBatch, spaced_words

WORD, NUMBER, NAME, UNIT = range(4)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, money and proportion. Currency signs are punctuation.
UNITS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yd yard yards mi mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l milliliter milliliters liter liters litre litres cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes h hr hrs hour hours day days week weeks
    month months year years mph kph knot knots
    cent cents dollar dollars euro euros yen rupee rupees peso pesos usd eur gbp
    percent degree degrees
"""
# Common English sentence openers, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """
    a after all an and are as at because before but by calculate can compute determine did do does
    each every find for from given he her his how i if in is it its last let my no now of on our
    she since so solve suppose that the their then there these they this those to today was we
    were what when where which while who why with yesterday you your
"""


def _hash_words(words: str) -> np.ndarray:
    return spaced_words(TextBatch.of(pa.array([words])))[0]


_KEYWORD_HASHES = {
    NUMBER: _hash_words(NUMBER_WORDS),
    UNIT: _hash_words(UNITS),
    WORD: _hash_words(SENTENCE_OPENERS),
}
# Prefiltering on the low 16 hash bits rejects most words more cheaply than a keyword lookup.
_KEYWORD_PREFILTER = np.zeros(1 << 16, bool)
_KEYWORD_PREFILTER[np.concatenate(list(_KEYWORD_HASHES.values())).astype(np.uint16)] = (
    True
)
_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64) * GOLDEN_RATIO_64)


@dataclass(frozen=True)
class Template:
    """The character span, type and value hash of every token in a batch of texts."""

    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    values: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return one hash per token: the word's own hash, or the placeholder for its slot type."""
        return np.where(
            self.types == WORD, self.values, _PLACEHOLDER_HASHES[self.types]
        )


def extract_templates(texts: TextBatch) -> tuple[Template, Template]:
    """Return two templates for ``texts``: one with all slot types and one without name slots.

    Names are detected by capitalization, so only the second template is case-insensitive.
    """
    char_classes = texts.kinds()
    hasher = SpanHasher(texts.lower())
    letter_spans = mask_to_spans(char_classes >= LOWER)
    digit_spans = mask_to_spans(char_classes == DIGIT)
    starts, ends = (
        np.sort(np.concatenate(offsets), kind="stable")
        for offsets in zip(letter_spans, digit_spans)
    )
    values = hasher(starts, ends)

    first_char_classes = char_classes[starts]
    types = np.select(
        [first_char_classes == DIGIT, first_char_classes == UPPER], [NUMBER, NAME], WORD
    ).astype(np.int8)
    candidate_idx = np.flatnonzero(_KEYWORD_PREFILTER[values.astype(np.uint16)])
    for keyword_type, hashes in _KEYWORD_HASHES.items():
        types[candidate_idx[np.isin(values[candidate_idx], hashes)]] = keyword_type

    def merge_adjacent_slots(types: np.ndarray) -> Template:
        """Merge slots of the same type separated by one character, as in "1,200" or "Mary Ann"."""
        is_continuation = np.zeros(len(types), bool)
        is_continuation[1:] = (types[1:] == types[:-1]) & (starts[1:] - ends[:-1] == 1)
        is_continuation &= types != WORD
        first_idx = np.flatnonzero(~is_continuation)
        last_idx = np.flatnonzero(~np.roll(is_continuation, -1))
        template = Template(
            starts[first_idx], ends[last_idx], types[first_idx], values[first_idx]
        )
        merged_idx = np.flatnonzero(first_idx != last_idx)
        template.values[merged_idx] = hasher(
            template.starts[merged_idx], template.ends[merged_idx]
        )
        return template

    return merge_adjacent_slots(types), merge_adjacent_slots(
        np.where(types == NAME, WORD, types).astype(np.int8)
    )
