"""Small synthetic corpora for the tests."""

import random

from tests.support import make_df

_SYLLABLES = {
    "en": "th er on an re he in ed ing ly".split(),
    "de": "sch ung ein ich keit ver zu ä ö tz".split(),
    "fr": "eau oi que eux é è ç ment ai ou".split(),
}


def generate_prose(seed, n_words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words that resemble ``language``."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        punctuation = "." if i % 9 == 8 or i == n_words - 1 else ""
        words.append((word.capitalize() if i % 9 == 0 else word) + punctuation)
    return " ".join(words)


def documents(spark, rows, *extra_columns: str):
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions.

    ``extra_columns`` are filled with dummy values to test column name collisions.
    """
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.selectExpr("*", *(f"'noise' AS {name}" for name in extra_columns))


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


# Null, empty, whitespace-only and very long texts, a duplicate row, and a row with a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (9004, generate_prose("long", 60_000)),
    (9005, generate_prose("twice", 40)),
    (9005, generate_prose("twice", 40)),
    (None, generate_prose("nameless", 40)),
]
