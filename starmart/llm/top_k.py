"""Exact top-k maximum inner product search over integer vectors, with upper-bound pruning.

Candidates are sorted by descending norm and split into blocks. Searching the first block gives
each query an initial threshold, its k-th best score. The Cauchy-Schwarz inequality then prunes

- every block, and every slice of a block, whose largest norm is too small to reach the threshold;
- every candidate whose partial inner product over the leading dimensions, plus the product of the
  two residual norms, is below the threshold. Vectors are first rotated onto the candidates'
  singular vectors to concentrate as much energy as possible in those dimensions.

Bounds are conservative and floating point; unpruned candidates are scored in integer arithmetic.

Based on Li, Chan, Yiu and Mamoulis, "FEXIPRO: fast and exact inner product retrieval", SIGMOD 2017.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from starmart.llm.support.arrays import expand_runs
from starmart.llm.support.batches import flattened, list_lengths
from starmart.llm.support.tables import checkpoint_and_resize
from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.numbering import assign_sequential_ids

# Number of vector components per candidate block, and the maximum per query group.
BLOCK_VALUES = 1 << 20
# Fraction of the candidates' energy (sum of squared norms) the leading dimensions must capture.
HEAD_ENERGY = 0.85

_GROUP_QUERIES, _SLICE_CANDIDATES = 1024, 512
# Bounds are widened by this fraction of the product of both norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find the top ``k`` candidates for each query. Both inputs have ``vec_id`` and ``vector``.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
    A query never matches its own id. Rows with a null id, vector or component are dropped, and
    ids are deduplicated by keeping the greatest vector. Vectors with fewer dimensions are
    zero-padded. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with_sort_key = _prepare_vectors(candidates).withColumn("shortness", -col("length"))
    candidates = assign_sequential_ids(
        with_sort_key, ["shortness", "vec_id"], start=0
    ).drop("shortness")
    queries = checkpoint_and_resize(_prepare_vectors(queries))
    shape = candidates.selectExpr("count(*)", "greatest(max(size(vector)), 1)")
    n_candidates, width = shape.first()

    block_rows = max(block_values // width, k + 1)
    n_groups = math.ceil(queries.count() / min(block_rows, _GROUP_QUERIES)) or 1
    candidates = candidates.withColumn("block", expr(f"id DIV {block_rows}")).drop("id")
    queries = queries.withColumn("group", pmod(xxhash64("vec_id"), lit(n_groups)))
    search = _TopKSearch(k, *_fit_svd_rotation(candidates, width))

    def search_blocks(probes: DataFrame) -> DataFrame:
        tiles = probes.selectExpr("block", "group AS visitors").distinct()
        blocks = candidates.join(tiles, "block").groupBy("block", "visitors")
        cogrouped = probes.groupBy("block", "group").cogroup(blocks)
        schema = "query_id bigint, vec_id bigint, score bigint"
        return cogrouped.applyInArrow(
            lambda query_group, block: search.run(query_group, block), schema
        )

    initial_probes = queries.selectExpr("*", "0L AS block", "DOUBLE('-inf') AS to_beat")
    matches = checkpoint_and_resize(
        search_blocks(checkpoint_and_resize(initial_probes))
    )
    if n_candidates > block_rows:
        remaining_probes = _route_to_remaining_blocks(
            queries, candidates, matches, (n_candidates - 1) // block_rows
        )
        matches = matches.union(search_blocks(checkpoint_and_resize(remaining_probes)))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return aggregate(valid_df.groupBy("vec_id"), vector="max(vector)").selectExpr(
        "*",
        "sqrt(aggregate(vector, 0D, (total, x) -> total + DOUBLE(x) * x)) AS length",
    )


def _fit_svd_rotation(candidates: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors and the number of leading dimensions.

    The vectors are matrix columns, ordered by descending singular value.
    """
    partial_sums = candidates.select("vector").mapInArrow(
        partial(_gram_matrix, width), "cell bigint, value double"
    )
    cells, values = map(
        np.asarray, partial_sums.groupBy("cell").sum("value").toArrow().columns
    )
    energies, vectors = np.linalg.eigh(
        np.bincount(cells, values, width**2).reshape(width, width)
    )
    energies = np.cumsum(energies[::-1].clip(0))
    return (
        vectors[:, ::-1].copy(),
        int(np.searchsorted(energies, HEAD_ENERGY * energies[-1])) + 1,
    )


def _gram_matrix(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], width).astype(np.float64)
        gram += vectors.T @ vectors
    yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def _route_to_remaining_blocks(
    queries: DataFrame, candidates: DataFrame, matches: DataFrame, last_block: int
) -> DataFrame:
    """Return one row per query and remaining block that could reach its ``to_beat`` threshold."""
    thresholds = matches.groupBy(col("query_id").alias("vec_id")).agg(
        F.min("score").alias("to_beat")
    )
    max_norms = checkpoint_and_resize(
        aggregate(candidates.groupBy("block"), longest="max(length)")
    )
    probes = queries.join(thresholds, "vec_id").selectExpr(
        *queries.columns,
        f"explode(sequence(1L, {last_block}L)) AS block",
        "DOUBLE(to_beat)",
    )
    can_reach_threshold = f"length * longest * (1 + {_BOUND_TOLERANCE}D) >= to_beat"
    return (
        join_lookups(probes, Lookup(max_norms, ["block"]))
        .filter(can_reach_threshold)
        .drop("longest")
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack ``vectors`` into a matrix, zero-padding or truncating each to ``width``.

    Truncation is safe because a query's extra components would only be multiplied by zero padding.
    """
    rows, columns = expand_runs(list_lengths(vectors))
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = flattened(vectors)[in_bounds]
    return matrix


@dataclass(frozen=True)
class _Vectors:
    """A vector batch. Inner products of ``summaries`` are upper bounds on those of ``exact`` rows."""

    ids: np.ndarray
    lengths: np.ndarray
    exact: np.ndarray
    summaries: np.ndarray


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    rotation: np.ndarray
    n_leading: int

    def run(self, query_group: pa.Table, block: pa.Table) -> pa.Table:
        """Return each query's top ``k`` candidates in ``block`` that score at least ``to_beat``."""
        queries = self._read(query_group)
        candidates = self._read(
            block.sort_by([("length", "descending"), ("vec_id", "ascending")])
        )
        thresholds = query_group["to_beat"].to_numpy().copy()
        top_k = np.zeros((3, 0), np.int64)
        start = 0
        size = min(2 * self.k, _SLICE_CANDIDATES)
        while start < block.num_rows:
            thresholds[thresholds <= _LOWEST] = -np.inf
            norm_bounds = (
                queries.lengths * candidates.lengths[start] * (1 + _BOUND_TOLERANCE)
            )
            if not len(active := np.flatnonzero(norm_bounds >= thresholds)):
                break
            bounds = (
                queries.summaries[active] @ candidates.summaries[start : start + size].T
            )
            query, candidate = np.nonzero(bounds >= thresholds[active, None])
            query = active[query]
            candidate = candidate + start
            scores = _products(queries, query, candidates, candidate)
            ids = candidates.ids[candidate]
            is_match = (scores >= thresholds[query]) & (ids != queries.ids[query])

            top_k = np.hstack(
                [top_k, [query[is_match], ids[is_match], scores[is_match]]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = expand_runs(np.bincount(top_k[0]))[1]
            kth_best = top_k[:, ranks == self.k - 1]
            thresholds[kth_best[0]] = kth_best[2]
            top_k = top_k[:, ranks < self.k]
            start = start + size
            size = min(2 * size, _SLICE_CANDIDATES)
        return pa.table(
            {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _read(self, rows: pa.Table) -> _Vectors:
        exact = _to_padded_matrix(rows["vector"], len(self.rotation))
        norms = rows["length"].to_numpy()
        rotated = exact.astype(np.float64) @ self.rotation
        residual_norms = np.linalg.norm(rotated[:, self.n_leading :], axis=1)
        summaries = [
            rotated[:, : self.n_leading],
            residual_norms,
            norms * math.sqrt(_BOUND_TOLERANCE),
        ]
        return _Vectors(
            rows["vec_id"].to_numpy(), norms, exact, np.column_stack(summaries)
        )


def _products(
    queries: _Vectors, query: np.ndarray, candidates: _Vectors, candidate: np.ndarray
) -> np.ndarray:
    """Compute inner products for the given index pairs, using Python ints if int64 may overflow."""
    scores = np.zeros(len(query), np.int64)
    chunk_size = max(BLOCK_VALUES // queries.exact.shape[1], 1)
    for start in range(0, len(query), chunk_size):
        chunk = slice(start, start + chunk_size)
        left = queries.exact[query[chunk]]
        right = candidates.exact[candidate[chunk]]
        scores[chunk] = np.einsum("ij,ij->i", left, right)
    for pair in np.flatnonzero(
        queries.lengths[query] * candidates.lengths[candidate] >= 2.0**62
    ):
        left = queries.exact[query[pair]]
        right = candidates.exact[candidate[pair]]
        scores[pair] = min(
            max(left.astype(object) @ right.astype(object), _LOWEST), _HIGHEST
        )
    return scores
