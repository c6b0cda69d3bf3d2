"""Score document perplexity with a hierarchical Pitman-Yor bigram model fitted to the corpus.

In Chinese restaurant process terms, each context (preceding word) is a restaurant whose dishes
are the words that follow it. Each of its tables adds a customer to the shared parent, the unigram
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.

Table counts (the seating) are sampled with blocked Gibbs sampling. Given an auxiliary gamma
variable per restaurant and the parent's weight per dish, the table counts of all (context, dish)
cells are independent. Each sweep therefore resamples all cells in parallel, then resamples those
variables from the new totals.

The count matrix is hash-partitioned on both words into a grid of tiles. This limits skew: a
frequent word is spread over a whole row or column of tiles, and a frequent bigram is pre-aggregated
within each document block before the shuffle. Per-word totals are aggregated in stripes (hash
partitions of the vocabulary). Nothing is broadcast, and only five sums per sweep are collected to
the driver. Words are compared by 63-bit hashes.

Only open cells, those with more than one customer, have a variable table count. All other cells
are aggregated once, so a sweep shuffles only the table counts and weights of words in open cells.

Based on Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", ACL 2006.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, fields, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starmart.llm.seating import sample_table_counts
from starmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    SpanHasher,
    mark_run_starts,
    serialize_arrays,
    lengths_to_offsets,
    mask_to_spans,
    assign_stripes,
    deserialize_arrays,
)
from starmart.llm.support.batches import to_list_array, flattened, extend_schema
from starmart.llm.support.parcels import (
    Inbox,
    deliver,
    build_message_schema,
    process_messages,
    build_messages,
)
from starmart.llm.support.tables import (
    kept_partitioned,
    checkpoint_and_resize,
    materialize_as_parquet,
)
from starmart.llm.support.text import TextBatch
from starmart.llm.support.token_blocks import (
    BLOCK_TOKENS,
    TokenBlock,
    read_blocks,
    materialize_token_blocks,
)
from starmart.operators.frames import union_all
from starmart.sources.filesystem import Folder

TILE_TOKENS = 2_000_000
BASE_SMOOTHING = 0.1

# Hash of the end-of-text token, which also serves as the context of a text's first word.
_END_TOKEN_HASH = GOLDEN_RATIO_64
# The lowest bit of a key is set when the word is a dish and cleared when it is a context.
_DISH_FLAG = np.uint64(1)
_TILE_DRAWS, _STRIPE_DRAWS = range(2)
_N_WAVES = 2
_TILES_PER_SWEEP_TASK = 3

_CELL_MESSAGE_SCHEMA = build_message_schema(
    context="bigint", dish="bigint", count="int"
)
_TILE_SCHEMA = """tile bigint, keys binary, cells binary, requests binary, open_stripes array<int>,
    open_contexts array<int>, open_dishes array<int>, open_customers array<bigint>"""
_OPEN_CELL_COLUMNS = ("open_contexts", "open_dishes", "open_customers")
_KEY_MESSAGE_SCHEMA = build_message_schema(
    key="bigint", customers="bigint", fixed_tables="bigint", is_open="boolean"
)
_STRIPE_SCHEMA = """stripe bigint, is_dish array<boolean>, customers array<bigint>,
    fixed_tables array<bigint>, tiles array<bigint>, n_open array<bigint>, open_keys array<int>,
    n_asked array<bigint>, asked_steps array<int>"""
_SEATING_MESSAGE_SCHEMA = build_message_schema(tables="bigint")
_TOTALS_MESSAGE_SCHEMA = build_message_schema(
    customers="bigint", mass="float", weight="float"
)
_PREDICTION_MESSAGE_SCHEMA = build_message_schema(
    log_probability="float", count="bigint"
)
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters for one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError("a discount lies between 0 and 1, and a strength above 0")


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. Predictions average ``n_samples`` sweeps after ``burn_in`` sweeps."""

    context: Prior = Prior(discount=0.8, strength=10.0)
    parent: Prior = Prior(discount=0.6, strength=10.0)
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError(
                "burn_in cannot be negative, and at least one sample is needed"
            )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    config: SamplerConfig = SamplerConfig(),
    *,
    block_tokens: int = BLOCK_TOKENS,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Train on the ``is_training`` rows of ``docs`` (``doc_id``, ``text``) and score every row.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended.
    Returns one row per input row:

    - ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``;
    - ``base_score``: the text's log10 probability under a unigram model with add-0.1 smoothing;
    - ``score`` and ``perplexity``: its Pitman-Yor log10 probability and per-token perplexity.

    Null text is treated as empty and has only the end token. A null ``is_training`` is treated as
    false. Duplicate rows and rows with a null id are processed like any other. With no training
    rows, the unknown word has probability 1 and both scores are 0. The result does not depend on
    how ``docs`` is partitioned.
    """
    flagged_docs = docs.select(
        "doc_id", is_training.eqNullSafe(True).alias("is_training"), "text"
    )
    blocks, n_tokens = materialize_token_blocks(flagged_docs, _tokenize, block_tokens)
    chain = _ChainState(
        config, side=max(1, math.ceil(math.sqrt(n_tokens / tile_tokens)))
    )

    cells = blocks.mapInArrow(partial(_send_cells, chain.side), _CELL_MESSAGE_SCHEMA)
    # Use one partition per tile: hash partitioning could put several large tiles in one task's memory.
    cells = cells.withColumn("receiver", col("receiver").cast("int"))
    cells = cells.repartitionById(chain.side**2, "receiver")
    with Folder.scratch(docs.sparkSession, "restaurants") as scratch_dir:
        tiles = process_messages(cells, partial(_merge_tile, chain.side), _TILE_SCHEMA)
        tiles = materialize_as_parquet(tiles, scratch_dir / "tiles")
        keys = _map_tiles(
            tiles.select("tile", "keys", "cells"),
            partial(_send_keys, chain),
            _KEY_MESSAGE_SCHEMA,
        )
        stripes = materialize_as_parquet(
            process_messages(keys, _merge_stripe, _STRIPE_SCHEMA),
            scratch_dir / "stripes",
        )
        open_tiles = tiles.select("tile", "open_stripes", *_OPEN_CELL_COLUMNS)
        n_tasks = math.ceil(chain.side**2 / _TILES_PER_SWEEP_TASK)
        with (
            kept_partitioned(open_tiles, "tile", n_tasks) as open_tiles,
            kept_partitioned(stripes, "stripe", n_tasks) as stripes,
        ):
            chain, totals = _run_sweeps(chain, open_tiles, stripes, scratch_dir)
        tiles = tiles.select("tile", "cells", "requests")
        predictions = _deliver_in_waves(
            totals, tiles, "tile", partial(_predict, chain), _PREDICTION_MESSAGE_SCHEMA
        )

    schema = extend_schema(flagged_docs.drop("text"), _SCORE_SCHEMA)
    scores = _deliver_in_waves(
        predictions, blocks, "block", partial(_score_block, chain), schema
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


@dataclass(frozen=True)
class _ParentTotals:
    """Totals over all dishes of the parent (unigram) restaurant after one sweep."""

    n_tokens: float
    n_dishes: float
    n_customers: float
    n_tables: float
    total_weight: float


@dataclass(frozen=True)
class _ChainState:
    """State sent to every task: sampler config, grid ``side`` length and per-sweep parent totals."""

    sampler: SamplerConfig
    side: int
    parents: tuple[_ParentTotals, ...] = ()

    @property
    def last_sweep(self) -> int:
        return self.sampler.burn_in + self.sampler.n_samples

    def random(self, *place: int) -> np.random.Generator:
        """Return an RNG seeded by ``place``, so retries and later tasks reproduce the same sample."""
        return np.random.default_rng([self.sampler.seed, len(place), *place])


@dataclass(frozen=True)
class _Tile:
    """One partition of the count matrix. ``contexts`` and ``dishes`` index its sorted keys."""

    number: int
    contexts: np.ndarray
    dishes: np.ndarray
    customers: np.ndarray

    @classmethod
    def read(cls, row: pa.Table) -> _Tile:
        contexts, dish_deltas, customers = deserialize_arrays(row["cells"][0])
        dishes = np.cumsum(dish_deltas, dtype=np.int32)
        return cls(row["tile"][0].as_py(), contexts, dishes, customers)

    @classmethod
    def read_open(cls, row: pa.Table) -> _Tile:
        return cls(
            row["tile"][0].as_py(),
            *(flattened(row[name]) for name in _OPEN_CELL_COLUMNS),
        )

    @property
    def is_open(self) -> np.ndarray:
        return self.customers > 1

    def is_open_key(self) -> np.ndarray:
        """Return a mask of the keys that appear in an open cell and therefore need a weight."""
        return self.per_key(self.is_open) > 0

    def open_part(self) -> _Tile:
        """Return a tile containing only the open cells, preserving cell and key order."""
        open_key_idx = np.cumsum(self.is_open_key(), dtype=np.int32) - 1
        contexts, dishes = (
            open_key_idx[key_idx[self.is_open]]
            for key_idx in (self.contexts, self.dishes)
        )
        return _Tile(self.number, contexts, dishes, self.customers[self.is_open])

    def per_key(self, values: np.ndarray) -> np.ndarray:
        """Sum per-cell ``values`` by context key and by dish key."""
        key_indices = (self.contexts, self.dishes)
        n_keys = max(key_idx.max(initial=-1) for key_idx in key_indices) + 1
        return sum(
            np.bincount(key_idx, values, n_keys) for key_idx in key_indices
        ).astype(np.int64)

    def reseat(
        self, chain: _ChainState, sweep: int, previous_totals: Inbox
    ) -> np.ndarray:
        """Sample each cell's table count for ``sweep``, using the previous sweep's weights."""
        weights = previous_totals["weight"].astype(np.float64)
        rates = weights[self.contexts] * weights[self.dishes]
        rates /= chain.parents[sweep - 1].total_weight or 1
        rng = chain.random(sweep, _TILE_DRAWS, self.number)
        return sample_table_counts(
            self.customers, rates, chain.sampler.context.discount, rng
        )


@dataclass(frozen=True)
class _Stripe:
    """Sweep-invariant data for a stripe's sorted keys, and the keys requested by each of ``tiles``.

    ``open_keys`` concatenates the indices of each tile's ``n_open`` open keys, in the order in
    which seating messages arrive. ``asked_steps`` holds the same for all requested keys,
    delta-encoded.
    """

    is_dish: np.ndarray
    customers: np.ndarray
    fixed_tables: np.ndarray
    tiles: np.ndarray
    n_open: np.ndarray
    open_keys: np.ndarray
    n_asked: np.ndarray
    asked_steps: np.ndarray | None = None

    @classmethod
    def read(cls, row: pa.Table) -> _Stripe:
        return cls(
            **{
                name: flattened(row[name])
                for name in row.column_names
                if name != "stripe"
            }
        )

    def answer(self, key_values: np.ndarray, is_needed: bool) -> pa.ListArray:
        """Return the values of each tile's requested keys, or empty lists if not ``is_needed``."""
        if not is_needed:
            return to_list_array(key_values[:0], np.zeros_like(self.n_asked))
        return to_list_array(key_values[np.cumsum(self.asked_steps)], self.n_asked)


def _deliver_in_waves(
    parcels: DataFrame,
    rows: DataFrame,
    key_column: str,
    handler: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Run ``deliver`` on one hash bucket of rows at a time to reduce peak shuffle size."""
    results = []
    for wave in range(_N_WAVES):
        wave_messages, wave_rows = (
            df.filter(pmod(xxhash64(column), lit(_N_WAVES)) == wave)
            for df, column in ((parcels, "receiver"), (rows, key_column))
        )
        results.append(
            checkpoint_and_resize(
                deliver(wave_messages, wave_rows, key_column, handler, schema)
            )
        )
    return union_all(results)


def _map_tiles(
    tiles: DataFrame, handler: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from handler(pa.table(batch.slice(index, 1))).to_batches()

    return tiles.mapInArrow(process_partition, schema)


def _to_single_row(**columns: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: to_list_array(values, [len(values)]) for name, values in columns.items()
    }


def _tokenize(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    codes = texts.codes
    starts, ends = mask_to_spans(
        (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    )
    lowercased = np.where(
        (codes >= ord("A")) & (codes <= ord("Z")), codes | 0x20, codes
    )
    n_words = texts.count(starts)
    return (
        np.insert(
            SpanHasher(lowercased)(starts, ends), np.cumsum(n_words), _END_TOKEN_HASH
        ),
        n_words + 1,
    )


def _compute_block_cells(block: TokenBlock, side: int) -> tuple[np.ndarray, ...]:
    """Return the tile, context and dish of each distinct bigram, and each token's cell index.

    Cells are sorted by tile and then in the tile's own order, so their indices within a tile are
    ascending.
    """
    words, ranks = np.unique(block.vocabulary, return_inverse=True)
    bigrams = ranks[block.tokens] * len(words) + ranks[np.roll(block.tokens, 1)]
    bigrams, token_cell_idx = np.unique(bigrams, return_inverse=True)
    dishes, contexts = (words[word_idx] for word_idx in np.divmod(bigrams, len(words)))
    tiles = assign_stripes(contexts, side) * side + assign_stripes(dishes, side)
    order = np.argsort(tiles.astype(np.min_scalar_type(side * side)), kind="stable")
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order))
    return (
        tiles[order],
        contexts[order] & ~_DISH_FLAG,
        dishes[order] | _DISH_FLAG,
        inverse_order[token_cell_idx],
    )


def _send_cells(
    side: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each block's bigram counts to their tiles. Bigrams only in non-training rows count 0."""
    for block in read_blocks(batches):
        tiles, contexts, dishes, token_cell_idx = _compute_block_cells(block, side)
        is_training = np.repeat(
            np.asarray(block.documents["is_training"]), block.lengths
        )
        counts = np.bincount(token_cell_idx[is_training], minlength=len(tiles)).astype(
            np.int32
        )
        messages = build_messages(
            block.number, tiles, context=contexts, dish=dishes, count=counts
        )
        yield from messages.to_batches()


def _merge_tile(side: int, inbox: Inbox) -> pa.Table:
    """Aggregate cell counts across blocks and record which cells each block requested."""
    all_keys = pa.array(np.concatenate([inbox.hashes("dish"), inbox.hashes("context")]))
    all_keys = all_keys.dictionary_encode()
    keys, ranks = np.unique(all_keys.dictionary.to_numpy(), return_inverse=True)
    dishes, contexts = all_keys.indices.to_numpy().reshape(2, -1)
    cells, requested_idx = np.unique(
        ranks[dishes] * len(keys) + ranks[contexts], return_inverse=True
    )
    dishes, contexts = (
        key_idx.astype(np.int32) for key_idx in np.divmod(cells, len(keys))
    )
    customers = np.bincount(requested_idx, inbox["count"]).astype(np.int64)
    tile = _Tile(inbox.receiver, contexts, dishes, customers)
    open_tile = tile.open_part()
    return pa.table(
        {
            "tile": [tile.number],
            "keys": [serialize_arrays(keys)],
            "cells": [
                serialize_arrays(
                    contexts, np.diff(dishes, prepend=np.int32(0)), customers
                )
            ],
            "requests": [
                serialize_arrays(
                    inbox.senders(), np.diff(requested_idx, prepend=0).astype(np.int32)
                )
            ],
        }
        | _to_single_row(
            open_stripes=assign_stripes(keys[tile.is_open_key()], side**2),
            open_contexts=open_tile.contexts,
            open_dishes=open_tile.dishes,
            open_customers=open_tile.customers,
        )
    )


def _send_keys(chain: _ChainState, row: pa.Table) -> pa.Table:
    """Send sweep-invariant key totals to the stripes. A single-customer cell always has one table."""
    tile, [keys] = _Tile.read(row), deserialize_arrays(row["keys"][0])
    return build_messages(
        tile.number,
        assign_stripes(keys, chain.side**2),
        key=keys,
        customers=tile.per_key(tile.customers),
        fixed_tables=tile.per_key(tile.customers == 1),
        is_open=tile.is_open_key(),
    )


def _merge_stripe(inbox: Inbox) -> pa.Table:
    """Aggregate key totals across tiles and record which keys each tile requested."""
    keys, requested_idx = np.unique(inbox.hashes("key"), return_inverse=True)
    tiles, tile_offsets, n_requested = np.unique(
        inbox.senders(), return_index=True, return_counts=True
    )
    stripe = _Stripe(
        is_dish=(keys & _DISH_FLAG) == _DISH_FLAG,
        customers=np.bincount(requested_idx, inbox["customers"]).astype(np.int64),
        fixed_tables=np.bincount(requested_idx, inbox["fixed_tables"]).astype(np.int64),
        tiles=tiles,
        n_open=np.add.reduceat(inbox["is_open"], tile_offsets, dtype=np.int64),
        open_keys=requested_idx[inbox["is_open"]].astype(np.int32),
        n_asked=n_requested,
        asked_steps=np.diff(requested_idx, prepend=0).astype(np.int32),
    )
    return pa.table({"stripe": [inbox.receiver]} | _to_single_row(**vars(stripe)))


def _run_sweeps(
    chain: _ChainState, open_tiles: DataFrame, stripes: DataFrame, scratch_dir: Folder
) -> tuple[_ChainState, DataFrame]:
    """Run the Gibbs sampler and return the final state and the last ``n_samples + 1`` sweeps' totals."""
    sum_columns = [field.name for field in fields(_ParentTotals)]
    schema = _TOTALS_MESSAGE_SCHEMA + "".join(
        f", {name} double" for name in sum_columns
    )
    seating = _map_tiles(
        open_tiles, partial(_init_seating, chain), _SEATING_MESSAGE_SCHEMA
    )
    retained_totals: list[DataFrame] = []
    for sweep in range(chain.last_sweep + 1):
        sweep_stripes = (
            stripes if sweep > chain.sampler.burn_in else stripes.drop("asked_steps")
        )
        totals = deliver(
            seating, sweep_stripes, "stripe", partial(_aggregate_stripe, chain), schema
        )
        totals = materialize_as_parquet(totals, scratch_dir / f"sweep-{sweep}")
        parent_totals = _ParentTotals(
            *totals.agg(*map(F.sum, sum_columns)).fillna(0).first()
        )
        chain = replace(chain, parents=(*chain.parents, parent_totals))
        totals = totals.drop(*sum_columns).withColumn("sweep", lit(sweep))
        retained_totals = [*retained_totals[-chain.sampler.n_samples :], totals]
        weights = totals.select("receiver", "sender", "weight")
        seating = deliver(
            weights,
            open_tiles,
            "tile",
            partial(_resample_seating, chain),
            _SEATING_MESSAGE_SCHEMA,
        )
    return chain, union_all(retained_totals)


def _init_seating(chain: _ChainState, row: pa.Table) -> pa.Table:
    """Initialise table counts from their asymptotic power law."""
    tile = _Tile.read_open(row)
    tables = np.floor(tile.customers**chain.sampler.context.discount)
    return _send_seating(row, tile, tables)


def _resample_seating(chain: _ChainState, row: pa.Table, weights: pa.Table) -> pa.Table:
    tile = _Tile.read_open(row)
    return _send_seating(
        row, tile, tile.reseat(chain, len(chain.parents), Inbox(weights))
    )


def _send_seating(row: pa.Table, tile: _Tile, tables: np.ndarray) -> pa.Table:
    return build_messages(
        tile.number, flattened(row["open_stripes"]), tables=tile.per_key(tables)
    )


def _aggregate_stripe(chain: _ChainState, row: pa.Table, seating: pa.Table) -> pa.Table:
    """Sum table counts per word, resample the parent's table counts, and sample the next weights.

    The output's ``mass`` is the numerator of the predictive distribution: the backoff mass for a
    context, and the discounted count in the parent for a dish.
    """
    context_prior = chain.sampler.context
    parent_prior = chain.sampler.parent
    sweep = len(chain.parents)
    stripe_id = row["stripe"][0].as_py()
    stripe = _Stripe.read(row)
    rng = chain.random(sweep, _STRIPE_DRAWS, stripe_id)
    is_dish = stripe.is_dish
    customers = stripe.customers
    n_keys = len(stripe.customers)
    open_tables = np.bincount(stripe.open_keys, Inbox(seating)["tables"], n_keys)
    tables = stripe.fixed_tables + open_tables.astype(np.int64)

    rate = 0.0
    if chain.parents:
        shape = (
            parent_prior.strength / parent_prior.discount + chain.parents[-1].n_tables
        )
        rate = chain.random(sweep).gamma(shape) / (chain.parents[-1].n_dishes + 1)
    parent_customers = np.where(is_dish, tables, 0)
    parent_tables = sample_table_counts(
        parent_customers, np.full(n_keys, rate), parent_prior.discount, rng
    )
    dish_mass = parent_customers - parent_prior.discount * parent_tables
    # Approximate the total weight of unoccupied tables with a gamma of the same mean and variance.
    scale = 1 - parent_prior.discount
    unoccupied_weight = rng.gamma(parent_prior.discount * rate / scale, scale, n_keys)
    dish_weight = np.where(
        parent_customers > 0, rng.gamma(dish_mass) + unoccupied_weight, 0
    )
    context_weight = rng.gamma(context_prior.strength / context_prior.discount + tables)

    mass = np.where(
        is_dish, dish_mass, context_prior.strength + context_prior.discount * tables
    )
    weight = np.where(is_dish, dish_weight, context_weight)
    totals = pa.table(
        {
            "receiver": stripe.tiles,
            "sender": np.full_like(stripe.tiles, stripe_id),
            "customers": stripe.answer(customers, sweep == chain.last_sweep),
            "mass": stripe.answer(
                mass.astype(np.float32), sweep > chain.sampler.burn_in
            ),
            "weight": to_list_array(
                weight[stripe.open_keys].astype(np.float32), stripe.n_open
            ),
        }
    )
    partial_totals = _ParentTotals(
        n_tokens=customers[is_dish].sum(),
        n_dishes=np.count_nonzero(parent_customers),
        n_customers=parent_customers.sum(),
        n_tables=parent_tables.sum(),
        total_weight=dish_weight.sum(),
    )
    for name, value in asdict(partial_totals).items():
        totals = totals.append_column(
            name, [[float(value)] + [0.0] * (totals.num_rows - 1)]
        )
    return totals


def _predict(chain: _ChainState, row: pa.Table, all_totals: pa.Table) -> pa.Table:
    """Send each block the log10 mean predictive probability of its cells, and its dish counts."""
    context_prior = chain.sampler.context
    parent_prior = chain.sampler.parent
    tile = _Tile.read(row)
    sweeps = range(chain.sampler.burn_in, len(chain.parents))
    totals = {
        sweep: Inbox(all_totals.filter(pc.field("sweep") == sweep)) for sweep in sweeps
    }
    counts = totals[chain.last_sweep]["customers"]

    open_tile = tile.open_part()
    tables = np.minimum(tile.customers, 1)
    numerator_sum = np.zeros(len(tile.customers))
    for sweep in sweeps[1:]:
        parent_totals = chain.parents[sweep]
        mass = totals[sweep]["mass"].astype(np.float64)
        base_mass = (
            parent_prior.strength + parent_prior.discount * parent_totals.n_tables
        ) / (parent_totals.n_dishes + 1)
        parent_probs = (mass + base_mass) / (
            parent_prior.strength + parent_totals.n_customers
        )
        tables[tile.is_open] = open_tile.reseat(chain, sweep, totals[sweep - 1])
        numerator_sum += tile.customers - context_prior.discount * tables
        numerator_sum += mass[tile.contexts] * parent_probs[tile.dishes]
    probs = (
        numerator_sum
        / chain.sampler.n_samples
        / (context_prior.strength + counts[tile.contexts])
    )

    block_ids, request_deltas = deserialize_arrays(row["requests"][0])
    requested_idx = np.cumsum(request_deltas)
    dishes = tile.dishes[requested_idx]
    log_probs = np.log10(probs).astype(np.float32)[requested_idx]
    is_run_start = mark_run_starts(block_ids, dishes)
    dish_counts = build_messages(
        tile.number, block_ids[is_run_start], count=counts[dishes[is_run_start]]
    )["count"]
    return build_messages(
        tile.number, block_ids, log_probability=log_probs
    ).append_column("count", dish_counts)


def _score_block(chain: _ChainState, row: pa.Table, parcels: pa.Table) -> pa.Table:
    block = TokenBlock.read(row)
    predictions = Inbox(parcels)
    corpus_totals = chain.parents[0]
    tiles, _, dishes, token_cell_idx = _compute_block_cells(block, chain.side)
    doc_offsets = lengths_to_offsets(block.lengths)[:-1]

    def sum_per_document(cell_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            cell_values[token_cell_idx], doc_offsets, dtype=np.float64
        )

    counts = predictions["count"][np.cumsum(mark_run_starts(tiles, dishes)) - 1]
    smoothed_total = corpus_totals.n_tokens + BASE_SMOOTHING * (
        corpus_totals.n_dishes + 1
    )
    return pa.table(
        {
            "doc_id": block.documents["doc_id"],
            "is_training": block.documents["is_training"],
            "n_tokens": block.lengths,
            "n_known": sum_per_document(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(doc_offsets), int(corpus_totals.n_tokens)),
            "base_score": sum_per_document(
                np.log10((counts + BASE_SMOOTHING) / smoothed_total)
            ),
            "score": sum_per_document(predictions["log_probability"]),
        }
    )
