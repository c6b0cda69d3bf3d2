"""Deobfuscate words altered by leetspeak, inserted separators or repeated letters.

Obfuscation is modelled as a noisy channel with a cost for each substitution, inserted separator
and repeated letter. Each span that may be obfuscated becomes a lattice with one column per run of
identical characters and one arc per candidate interpretation of that run. Viterbi decoding finds
the most likely path under the channel and a character 4-gram model trained on the corpus's words.
The unchanged text is always one of the paths.

Normal text also contains double letters and spaces, so edits cost more where there is no other
sign of obfuscation. Lattices end at line breaks and at gaps whose removal cannot improve any path.

After three unambiguous letters, all paths converge to the same state. A lattice therefore splits
into independent sections, and the letters between them need no decoding. The sections of a batch
are decoded together with vectorised operations, one column per step. Sections far longer than any
word are decoded individually, without truncation.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.support.arrays import (
    mark_run_starts,
    spans_to_indices,
    lengths_to_offsets,
    mask_to_spans,
    expand_runs,
)
from starmart.llm.support.batches import map_batches, map_texts, iter_text_chunks
from starmart.llm.support.text import LOWER, SPACE, TextBatch

# Maps each leetspeak character to the letters it can represent.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Noisy-channel edit costs, in nats.
SUBSTITUTION_COST = 1.5
REPEAT_COST = 1.5
SEPARATOR_COST = 2.0
# Penalty added to each edit in text that shows no sign of obfuscation.
PLAIN_TEXT_COST = 4.0

# Model alphabet: a word boundary, a to z, and five buckets for all other letters.
_BITS, _ORDER = 5, 4
_N_SYMBOLS = 1 << _BITS
_N_GRAMS = 1 << (_BITS * _ORDER)
_BOUNDARY, _ANY = 0, _N_SYMBOLS
_MAX_COST = 16.0

# A lattice column's class is either its substitute character's code point or one of these.
_LETTER, _SEPARATOR, _END = range(3)
_OWN_LETTER = -1
_MAX_RUN_LENGTH = 3
# Maximum section length for vectorised decoding, which is slow once only one long section remains.
_SIDE_BY_SIDE_COLUMNS = 512
_ARC_DTYPE = np.dtype([("letter", "i4"), ("copies", "i1"), ("cost", "f4")])


def _build_column_arcs(
    column_class: int, run_length: int
) -> list[tuple[int, int, float]]:
    """Build a column's arcs. The first leaves the text unchanged and is the only zero-cost arc."""
    shorter_runs = [(copies, REPEAT_COST) for copies in range(1, run_length)]
    if column_class == _LETTER:
        return [
            (_OWN_LETTER, copies, cost)
            for copies, cost in [(run_length, 0), *shorter_runs]
        ]
    arcs = [(_BOUNDARY, 1, 0)]
    if column_class == _SEPARATOR:
        arcs.append((_BOUNDARY, 0, SEPARATOR_COST))
    elif column_class != _END and not chr(column_class).isdigit():
        arcs.append((_BOUNDARY, 0, SUBSTITUTION_COST))
    for letter in CHAR_SUBSTITUTIONS.get(chr(column_class), ""):
        for copies, cost in (
            shorter_runs
            if run_length == _MAX_RUN_LENGTH
            else [(run_length, 0), *shorter_runs]
        ):
            arcs.append((ord(letter), copies, SUBSTITUTION_COST + cost))
    return arcs


_COLUMN_ARCS = [
    [
        (letter, copies, cost and cost + penalty)
        for letter, copies, cost in _build_column_arcs(code, run + 1)
    ]
    for code in range(128)
    for run in range(_MAX_RUN_LENGTH)
    for penalty in (0, PLAIN_TEXT_COST)
]
_ARCS = np.array([arc for arcs in _COLUMN_ARCS for arc in arcs], _ARC_DTYPE)
_N_ARCS = np.array([len(arcs) for arcs in _COLUMN_ARCS])
_ARC_OFFSETS = lengths_to_offsets(_N_ARCS)
_IS_SUBSTITUTE = np.isin(
    np.arange(128), [ord(character) for character in CHAR_SUBSTITUTIONS]
)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model, where ``costs[gram]`` is -log P(last symbol | preceding symbols)."""

    costs: np.ndarray

    def restore(self, texts: TextBatch) -> TextBatch:
        """Replace each potentially obfuscated span with its most likely decoding."""
        lower, kinds = texts.lower(), texts.kinds()
        is_plain = np.ones(len(lower), bool)
        is_plain[spans_to_indices(*_find_candidate_spans(lower, kinds))] = False
        starts, ends = self._lattice_spans(lower, kinds, is_plain)
        if not len(starts):
            return texts
        # Include the character after each span as a final column that terminates the word.
        positions = spans_to_indices(starts, ends + 1)
        is_end = np.zeros(len(positions), bool)
        is_end[np.cumsum(ends + 1 - starts) - 1] = True
        run_indices = np.flatnonzero(mark_run_starts(lower[positions], is_end))
        run_starts = positions[run_indices]
        run_lengths = np.diff(run_indices, append=len(positions))
        codes = lower[run_starts].astype(np.int64)
        classes = np.select(
            [
                is_end[run_indices],
                kinds[run_starts] >= LOWER,
                _IS_SUBSTITUTE.take(codes, mode="clip"),
            ],
            [_END, _LETTER, codes],
            _SEPARATOR,
        )
        arcs = self._best_arcs(codes, classes, run_lengths, is_plain[run_starts])

        is_edited = arcs["cost"] > 0
        arcs = arcs[is_edited]
        run_starts = run_starts[is_edited]
        run_lengths = run_lengths[is_edited]
        restored = texts.codes.copy()
        copies = np.ones(len(lower), np.int8)
        restored[run_starts] = np.where(
            arcs["letter"] > 0, arcs["letter"], restored[run_starts]
        )
        copies[spans_to_indices(run_starts, run_starts + run_lengths)] = 0
        copies[run_starts] = arcs["copies"]
        return TextBatch(
            np.repeat(restored, copies),
            lengths_to_offsets(texts.total(copies).astype(np.int64)),
        )

    def _lattice_spans(
        self, lower: np.ndarray, kinds: np.ndarray, is_plain: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find spans that look obfuscated or contain a double letter or a removable gap."""
        is_letter = kinds >= LOWER
        starts, ends = mask_to_spans(
            is_letter | _detect_substitutes(lower, is_letter) | ~is_plain
        )
        if not len(starts):
            return starts, ends
        is_double = np.append(False, (lower[1:] == lower[:-1]) & is_letter[1:])
        symbols = np.where(is_letter, _encode_symbols(lower, is_letter), _ANY)
        gains = self._closing_gains(symbols, is_double, ends[:-1], starts[1:])

        column_cost = SEPARATOR_COST + PLAIN_TEXT_COST
        gaps = np.flatnonzero(gains > column_cost)
        gap_ids, offsets = expand_runs(starts[gaps + 1] - ends[gaps])
        positions = ends[gaps][gap_ids] + offsets
        codes = lower[positions]
        n_columns = np.bincount(gap_ids, codes != lower[positions - 1])
        # A substitute character inside a gap is punctuation, and ends the word like a line break.
        n_breaks = np.bincount(
            gap_ids, (codes == ord("\n")) | _IS_SUBSTITUTE.take(codes, mode="clip")
        )
        is_joined = np.zeros(len(gains), bool)
        is_joined[gaps] = (gains[gaps] > n_columns * column_cost) & (n_breaks == 0)

        signal_positions = np.append(
            np.flatnonzero(is_double | ~is_plain), starts[1:][is_joined]
        )
        starts = starts[np.append(True, ~is_joined)]
        ends = ends[np.append(~is_joined, True)]
        has_signal = np.zeros(len(starts), bool)
        has_signal[np.searchsorted(starts, signal_positions, "right") - 1] = True
        return starts[has_signal], ends[has_signal]

    def _closing_gains(
        self,
        symbols: np.ndarray,
        is_double: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound, over all decodings, on the model cost saved by removing each gap."""
        # Symbols beyond a double letter or a non-letter depend on the decoding, so use a wildcard.
        before = [symbols[starts - 1]]
        after = [symbols[ends]]
        for step in range(1, _ORDER - 1):
            is_ambiguous = (before[0] == _ANY) | is_double[starts - step]
            before.insert(0, np.where(is_ambiguous, _ANY, symbols[starts - step - 1]))
            is_ambiguous = (after[-1] == _ANY) | is_double.take(
                ends + step, mode="clip"
            )
            after.append(
                np.where(is_ambiguous, _ANY, symbols.take(ends + step, mode="clip"))
            )
        context = (*before, *after)
        return sum(
            table[context[n : n + _ORDER]] for n, table in enumerate(self._gain_tables)
        )

    @cached_property
    def _gain_tables(self) -> list[np.ndarray]:
        """Cost savings for the three n-grams spanning a removed gap; ``_ANY`` holds the maximum."""
        costs = self.costs.astype(np.float32).reshape([_N_SYMBOLS] * _ORDER)
        tables = []
        for n_before in range(_ORDER - 1, 0, -1):
            gains = costs[(_BOUNDARY,) * n_before] - costs
            if n_before == _ORDER - 1:
                gains += costs[..., _BOUNDARY, None]
            # Removing the gap has no effect on symbols after the next word boundary.
            for axis in range(n_before, _ORDER - 1):
                gains.swapaxes(0, axis)[_BOUNDARY] = 0
            for axis in range(_ORDER):
                gains = np.concatenate([gains, gains.max(axis, keepdims=True)], axis)
            tables.append(gains)
        return tables

    def _best_arcs(
        self,
        codes: np.ndarray,
        classes: np.ndarray,
        run_lengths: np.ndarray,
        is_plain: np.ndarray,
    ) -> np.ndarray:
        """Return each column's arc on the minimum-cost path through its lattice."""
        arc_set_ids = (
            2
            * (classes * _MAX_RUN_LENGTH + np.minimum(run_lengths, _MAX_RUN_LENGTH) - 1)
            + is_plain
        )
        symbols = _encode_symbols(codes, codes > 0)
        is_end = classes == _END
        columns, is_last = _sections(_N_ARCS[arc_set_ids] > 1, is_end)
        ends = np.flatnonzero(is_last) + 1
        lengths = np.diff(ends, prepend=0)
        first_columns = columns[ends - lengths]
        states = np.zeros(len(ends), np.int64)
        for lag in range(_ORDER - 1, 0, -1):
            prev_columns = (first_columns - lag).clip(-1)
            states = (states * _N_SYMBOLS + symbols[prev_columns]) * ~is_end[
                prev_columns
            ]

        best_arcs = _ARC_OFFSETS[arc_set_ids]
        is_long = lengths > _SIDE_BY_SIDE_COLUMNS
        is_short = np.repeat(~is_long, lengths)
        short_columns = columns[is_short]
        best_arcs[short_columns] = self._decode_side_by_side(
            states[~is_long],
            symbols[short_columns],
            arc_set_ids[short_columns],
            is_last[is_short],
        )
        for state, start, length in zip(
            states[is_long], first_columns[is_long], lengths[is_long]
        ):
            section = slice(start, start + length)
            best_arcs[section] = self._decode_alone(
                int(state), symbols[section], arc_set_ids[section]
            )
        return _ARCS.take(best_arcs)

    @cached_property
    def _wide_costs(self) -> np.ndarray:
        """``costs`` as float32, which the CPU can add without conversion."""
        return self.costs.astype(np.float32)

    def _decode_alone(
        self, state: int, symbols: np.ndarray, arc_set_ids: np.ndarray
    ) -> np.ndarray:
        """Viterbi-decode one section. Matches the vectorised decoder, including tie-breaking."""
        costs = memoryview(self._wide_costs)
        arc_symbols = _encode_symbols(_ARCS["letter"], _ARCS["letter"] > 0).tolist()
        arc_offsets = _ARC_OFFSETS.tolist()
        backpointers = array("q")
        path_arcs = array("H")
        paths = [(state, 0.0, -1)]
        for input_symbol, arc_set_id in zip(*map(memoryview, (symbols, arc_set_ids))):
            arcs, best_by_state = _COLUMN_ARCS[arc_set_id], {}
            for prev_state, path_cost, parent in paths:
                for arc, (letter, copies, cost) in enumerate(
                    arcs, arc_offsets[arc_set_id]
                ):
                    symbol = input_symbol if letter == _OWN_LETTER else arc_symbols[arc]
                    state, cost = prev_state, path_cost + cost
                    for _ in range(copies):
                        gram = state * _N_SYMBOLS + symbol
                        cost += costs[gram]
                        state = (
                            gram % (_N_GRAMS // _N_SYMBOLS)
                            if symbol != _BOUNDARY
                            else 0
                        )
                    if state not in best_by_state or cost < best_by_state[state][0]:
                        best_by_state[state] = cost, parent, arc
            paths = []
            for state, (cost, parent, arc) in sorted(best_by_state.items()):
                paths.append((state, cost, len(path_arcs)))
                backpointers.append(parent)
                path_arcs.append(arc)

        best_arcs, path = array("H"), paths[0][2]
        while path >= 0:
            best_arcs.append(path_arcs[path])
            path = backpointers[path]
        return np.asarray(best_arcs)[::-1]

    def _decode_side_by_side(
        self,
        state: np.ndarray,
        symbols: np.ndarray,
        arc_set_ids: np.ndarray,
        is_last: np.ndarray,
    ) -> np.ndarray:
        """Viterbi-decode all sections at once and return the index of each column's best arc.

        ``state`` holds the initial state of each section.
        """
        arc_offsets = _ARC_OFFSETS[arc_set_ids]
        n_arcs = _N_ARCS[arc_set_ids]
        letters, copies, arc_costs = (_ARCS[name].copy() for name in _ARC_DTYPE.names)
        arc_symbols = _encode_symbols(letters, letters > 0)
        emits_input = letters == _OWN_LETTER
        column = np.flatnonzero(np.roll(is_last, 1))
        cost = np.zeros(len(column))
        active = np.arange(len(column))
        steps = []
        while len(active):
            parent, choice = expand_runs(n_arcs[column[active]])
            parent = active[parent]
            column = column[parent]
            arcs = arc_offsets[column] + choice
            symbol = np.where(emits_input[arcs], symbols[column], arc_symbols[arcs])
            cost = cost[parent] + arc_costs[arcs]
            state, cost = self._emit(state[parent], cost, symbol, copies[arcs])
            # Keep only the minimum-cost path for each (column, state) pair.
            best = _select_min_cost_paths(column * _N_GRAMS + state, cost)
            column = column[best]
            is_done = is_last[column]
            steps.append((parent[best], column, arcs[best], is_done.nonzero()[0]))
            column = column + 1
            state = state[best]
            cost = cost[best]
            active = (~is_done).nonzero()[0]

        best_arcs = np.zeros(len(symbols), np.int64)
        path = np.zeros(0, np.int64)
        for parent, column, arcs, finished in reversed(steps):
            path = np.concatenate([path, finished])
            best_arcs[column[path]] = arcs[path]
            path = parent[path]
        return best_arcs

    def _emit(
        self,
        state: np.ndarray,
        cost: np.ndarray,
        symbols: np.ndarray,
        copies: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance states and costs along arcs. A state is the current word's last three symbols."""
        for copy in range(copies.max()):
            active = (copies > copy).nonzero()[0]
            emitted = symbols[active]
            grams = state[active] * _N_SYMBOLS + emitted
            cost[active] += self._wide_costs[grams]
            state[active] = (grams & (_N_GRAMS // _N_SYMBOLS - 1)) * (
                emitted != _BOUNDARY
            )
        return state, cost


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model to the unobfuscated words in ``text``, with Witten-Bell smoothing.

    The model has a fixed size of 2 MB. Null and empty texts are ignored.
    """
    partial_counts = map_batches(
        docs.select("text"), _count_ngrams, "gram bigint, n bigint"
    )
    grams, counts = map(
        np.asarray, partial_counts.groupBy("gram").sum("n").toArrow().columns
    )
    # Truncate the context at word boundaries so that a word is independent of the preceding text.
    for modulus in _N_SYMBOLS ** np.arange(1, _ORDER):
        grams = np.where(
            grams // modulus % _N_SYMBOLS == _BOUNDARY, grams % modulus, grams
        )
    counts = np.bincount(grams, counts * (grams != _BOUNDARY), _N_GRAMS)

    probabilities = np.full((1, _N_SYMBOLS), 1 / _N_SYMBOLS)
    for n_histories in _N_SYMBOLS ** np.arange(_ORDER):
        observed = counts.reshape(-1, n_histories, _N_SYMBOLS).sum(axis=0)
        n_distinct = np.count_nonzero(observed, axis=1, keepdims=True).clip(1)
        backoff = probabilities[np.arange(n_histories) % len(probabilities)]
        probabilities = (observed + n_distinct * backoff) / (
            observed.sum(axis=1, keepdims=True) + n_distinct
        )
    costs = np.minimum(-np.log(probabilities.ravel()), _MAX_COST).astype(np.float16)
    costs[_BOUNDARY] = 0
    return CharacterModel(costs)


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return ``doc_id`` and the ``restored`` text for each row. Null text yields an empty string."""

    def restore_batch(texts: pa.Array) -> dict[str, list[str]]:
        return {"restored": model.restore(TextBatch.of(texts)).strings()}

    return map_texts(docs.select("doc_id", "text"), restore_batch, "restored string")


def _encode_symbols(lower: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    symbols = lower.astype(np.int32) & (_N_SYMBOLS - 1)
    beyond_z = np.flatnonzero(lower > ord("z"))
    symbols[beyond_z] = 27 + lower[beyond_z] % 5
    return symbols * is_letter


def _sections(
    has_choice: np.ndarray, is_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns whose cost depends on an arc choice, and whether paths converge at each."""
    needs_decoding = follows_choice = has_choice
    for _ in range(_ORDER - 1):
        follows_choice = np.roll(follows_choice & ~is_end, 1) & ~has_choice
        needs_decoding = needs_decoding | follows_choice
    columns = np.flatnonzero(needs_decoding)
    return columns, (follows_choice | is_end)[columns]


def _select_min_cost_paths(nodes: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each node's first minimum-cost path, in ascending node order."""
    # Complex keys sort by (node, cost) in one pass, which is fast as the nodes are nearly sorted.
    order = (nodes + 1j * costs).argsort(kind="stable")
    return order[mark_run_starts(nodes[order])]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_GRAMS, np.int64)
    for chunk in iter_text_chunks(batches):
        texts = TextBatch.of(chunk["text"])
        lower, kinds = texts.lower(), texts.kinds()
        symbols = _encode_symbols(lower, kinds >= LOWER)
        symbols[spans_to_indices(*_find_candidate_spans(lower, kinds))] = _BOUNDARY
        grams = symbols.copy()
        for lag in range(1, _ORDER):
            grams[lag:] |= symbols[:-lag] << (_BITS * lag)
        np.add.at(counts, grams, 1)
    observed_grams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_grams, "n": counts[observed_grams]})


def _find_candidate_spans(
    lower: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find spans with a letter plus a substitute character, elongation or ambiguous separator."""
    is_letter = kinds >= LOWER
    is_substitute = _detect_substitutes(lower, is_letter)
    starts, ends = mask_to_spans(is_letter | is_substitute)
    if not len(starts):
        return starts, ends
    is_joined = _detect_ambiguous_gaps(lower, kinds, starts, ends)

    is_double = (lower[1:] == lower[:-1]) & is_letter[1:]
    is_elongated = is_double[:-2] & (is_double[1:-1] | is_double[2:])
    signal_positions = [
        np.flatnonzero(is_substitute),
        np.flatnonzero(is_elongated),
        starts[1:][is_joined],
    ]
    starts = starts[np.append(True, ~is_joined)]
    ends = ends[np.append(~is_joined, True)]
    candidates = np.unique(
        np.searchsorted(starts, np.concatenate(signal_positions), "right") - 1
    )
    starts = starts[candidates]
    ends = ends[candidates]
    span_ids, offsets = expand_runs(ends - starts)
    has_letter = np.bincount(span_ids, is_letter[starts[span_ids] + offsets]) > 0
    return starts[has_letter], ends[has_letter]


def _detect_substitutes(lower: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that may be leetspeak substitutes for letters.

    At the end of a word, exclamation marks and runs of three or more identical characters are
    treated as punctuation and excluded.
    """
    is_substitute = _IS_SUBSTITUTE.take(lower, mode="clip")
    positions = np.flatnonzero(is_substitute)
    run_indices = np.flatnonzero(
        mark_run_starts(lower[positions], positions - np.arange(len(positions)))
    )
    starts = positions[run_indices]
    ends = starts + np.diff(run_indices, append=len(positions))
    is_trailing = ~is_letter[ends] & ~is_substitute[ends]
    is_punctuation = is_trailing & (
        (lower[starts] == ord("!")) | (ends - starts >= _MAX_RUN_LENGTH)
    )
    is_substitute[spans_to_indices(starts[is_punctuation], ends[is_punctuation])] = (
        False
    )
    return is_substitute


def _detect_ambiguous_gaps(
    lower: np.ndarray, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the gaps between adjacent spans that may be inside a word.

    A gap qualifies if it is a single non-space character, or a short gap in a sequence of three or
    more single-character spans.
    """
    widths = starts[1:] - ends[:-1]
    is_single_char = ends - starts == 1
    is_spaced = is_single_char[1:] & is_single_char[:-1] & (widths <= 3)
    newline_gaps = np.searchsorted(starts, np.flatnonzero(lower == ord("\n"))) - 1
    is_spaced[newline_gaps[(newline_gaps >= 0) & (newline_gaps < len(widths))]] = False
    padded = np.pad(is_spaced, 1)
    return is_spaced & (padded[:-2] | padded[2:]) | (widths == 1) & (
        kinds[ends[:-1]] != SPACE
    )
