"""Toxicity and deobfuscation tests. The insults and their obfuscated forms are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import deobfuscation
from starmart.llm.deobfuscation import deobfuscate_texts
from starmart.llm.support.text import TextBatch
from starmart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    labels,
    generate_prose,
)
from tests.support import row_multiset

INSULTS = ["idiot", "loser", "moron", "stupid", "worthless"]


@pytest.fixture(scope="module")
def model(spark):
    rows, label_rows = [], []
    for doc_id in range(300):
        rng = random.Random(doc_id)
        words = generate_prose(doc_id, 80).split()
        for insult in rng.choices(INSULTS, k=3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
        label_rows.append((doc_id, int(doc_id % 5 == 0)))
    label_rows += [(9001, 0), (9002, None), (9005, 0), (None, 1), (77_777, 1)]
    docs = documents(spark, rows + EDGE_CASE_ROWS, "label", "restored")
    return fit_toxicity(docs, labels(spark, label_rows))


def restored(model, *texts):
    return model.characters.restore(
        TextBatch.of(pa.array(texts, pa.string()))
    ).strings()


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("an 1d10t!", "an idiot!"),
        ("l0$3r, he", "loser, he"),
        ("w0r7h1e55", "worthless"),
        ("M*ron", "Moron"),
        ("he s t u p i d in", "he stupid in"),
        ("i.d.i.o.t.", "idiot."),
        ("m - 0 - r - 0 - n", "moron"),
        ("id\N{ZERO WIDTH SPACE}iot", "idiot"),
        ("stuuuuupiiid", "stupid"),
        ("worthlesssss", "worthless"),
        ("iiddiioott", "idiot"),
        ("l o s e r m o r o n", "loser moron"),
        ("stuupid", "stupid"),
        ("an looser.", "an loser."),
        ("an id iot in", "an idiot in"),
        ("st up id", "stupid"),
        ("wort  hless", "worthless"),
        ("1d iott", "idiot"),
        ("1 diot", "idiot"),
        ("m 0 ron", "moron"),
    ],
)
def test_restores_obfuscated_words(model, written, meant):
    assert restored(model, "he", written, "") == ["he", meant, ""]


def test_plain_text_is_unchanged(model):
    texts = ["Ther 1984, 3.5 + 40 = 43.5!", "he-in on/an", "he!!! *** an\n", "😀"]
    assert restored(model, *texts) == texts


def test_preserves_double_letters_and_spaces_in_unobfuscated_words(model):
    texts = [
        f"{generate_prose(n, 40)} {' '.join(INSULTS)} {generate_prose(-n, 40)}"
        for n in range(1000, 1050)
    ]
    # Consecutive double letters count as obfuscation, but the synthetic prose contains a few.
    texts = [re.sub(r"\w*(\w)\1(\w)\2\w*", "heer", text) for text in texts]
    assert restored(model, *texts) == texts


def test_splitting_lattices_at_gaps_does_not_change_output(model, monkeypatch):
    fragments = (
        "id iot i d st up stuu pid lo ser 1d m0 ron wort hless he an ing".split()
    )
    texts = [
        " ".join(random.Random(seed).choices(fragments, k=30)) for seed in range(200)
    ]
    split_result = restored(model, *texts)
    monkeypatch.setattr(
        deobfuscation.CharacterModel,
        "_closing_gains",
        lambda self, symbols, is_double, starts, ends: np.full(len(starts), np.inf),
    )
    assert restored(model, *texts) == split_result != texts


def test_very_long_obfuscated_span_is_fully_decoded(model):
    words = restored(model, "l o s e r " * 30_000 + "m o r o n")[0].split()
    assert words[-1] == "moron"
    assert words.count("loser") == len(words) - 1 == 30_000


def test_words_in_long_obfuscated_span_are_not_split(model):
    assert restored(model, "1 d 1 0 t " * 1000)[0].split() == ["idiot"] * 1000


def test_batched_and_individual_lattice_decoding_match(model, monkeypatch):
    texts = [
        "".join(random.Random(n).choices("loserid0135$!*| .-éЖ", k=60))
        for n in range(100)
    ]
    batched_result = restored(model, *texts)
    monkeypatch.setattr(deobfuscation, "_SIDE_BY_SIDE_COLUMNS", 0)
    assert restored(model, *texts) == batched_result


def test_decodes_only_columns_near_ambiguous_characters(model, monkeypatch):
    original_emit = deobfuscation.CharacterModel._emit
    path_counts = []

    def counting_emit(self, state, *args):
        path_counts.append(len(state))
        return original_emit(self, state, *args)

    monkeypatch.setattr(deobfuscation.CharacterModel, "_emit", counting_emit)
    assert restored(model, "w0rthless." * 40) == ["worthless." * 40]
    # One step per column of the longest section, regardless of the lattice length.
    assert len(path_counts) == len(["ss", ".", "w", "0", "r", "t", "h"])


@pytest.mark.parametrize("longest", [0, 8, 512])
def test_sectioned_decoding_matches_full_lattice_decoding(model, monkeypatch, longest):
    fragments = [
        *"loserid0135$!*| .-éЖ\n",
        "oo",
        "sss",
        "ther",
        "ing",
        "stup",
        "worth",
        "less",
    ]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 90)) for n in range(600)]
    monkeypatch.setattr(deobfuscation, "_SIDE_BY_SIDE_COLUMNS", longest)
    sectioned_result = restored(model, *texts)
    monkeypatch.setattr(
        deobfuscation,
        "_sections",
        lambda has_choice, is_end: (np.arange(len(is_end)), is_end),
    )
    assert restored(model, *texts) == sectioned_result != texts


def test_decoder_finds_minimum_cost_candidate(model):
    def compute_cost(letters):
        total, state = 0.0, 0
        for symbol in [*(ord(letter) % 32 * letter.isalpha() for letter in letters), 0]:
            total += float(model.characters.costs[state * 32 + symbol])
            state = (state * 32 + symbol) % 32**3 if symbol else 0
        return total

    for seed in range(200):
        word = "h" + "".join(random.Random(seed).sample("01345789tenrl", 6))
        candidates = map(
            "".join,
            product(*(c + deobfuscation.CHAR_SUBSTITUTIONS.get(c, "") for c in word)),
        )
        costs = {
            candidate: compute_cost(candidate)
            + deobfuscation.SUBSTITUTION_COST
            * sum(a != b for a, b in zip(word, candidate))
            for candidate in candidates
        }
        assert costs[restored(model, word)[0]] == pytest.approx(min(costs.values()))


@given(
    st.lists(
        st.none() | st.text("ao1$!*. -\néЖ\0", max_size=15), min_size=1, max_size=4
    )
)
@settings(deadline=None)
def test_deobfuscation_is_independent_of_other_texts_in_batch(model, texts):
    assert restored(model, *texts) == [restored(model, text)[0] for text in texts]


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    obfuscated = "1d10t s t u p i d looooser m0r0n"
    rows = [
        (1, f"{generate_prose('a', 60)} {obfuscated}"),
        (2, f"{generate_prose('b', 20_000)} {obfuscated} {obfuscated}"),
        (3, generate_prose("c", 60)),
        *EDGE_CASE_ROWS,
    ]
    scores = score_toxicity(documents(spark, rows, "score", "is_toxic"), model)
    assert row_multiset(scores.select("doc_id", "is_toxic")) == row_multiset(
        (n, n in (1, 2)) for n, _ in rows
    )
    scores_by_id = collect_by_id(scores)
    assert scores_by_id[9001].score == scores_by_id[9002].score
    assert all(0 <= row.score <= 1 for row in scores_by_id.values())
    assert row_multiset(
        deobfuscate_texts(documents(spark, [(1, "l0ser"), (2, None)]), model.characters)
    ) == row_multiset([(1, "loser"), (2, "")])


def test_empty_training_set_gives_neutral_scores(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, labels(spark, []))
    assert score_toxicity(empty_df, model).isEmpty()
    assert model.scores(pa.array(["1d10t", None])) == pytest.approx(
        np.array([0.5, 0.5])
    )
