"""Connected components by randomized contraction.

In each pass, every task runs union-find on its local edges, every node is labeled with the
lowest-ranked node it was merged with, and the edges are rewritten between those labels. Ranks are
hashes salted with the pass number, so the graph shrinks by a constant factor each time and even a
long chain converges in a logarithmic number of passes. Edges are partitioned by both endpoints, so
high-degree nodes do not cause skew.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups
from starmart.runtime import materialize

# Pickle this module's task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node) and ``n_nodes`` for each connected node.

    ``edges`` has two integer columns. Direction, duplicates, self-loops and rows with a null are
    ignored. Each task processes about ``edges_in_memory`` edges at a time.
    """
    remaining_edges = edges.toDF("a", "b").selectExpr(
        "BIGINT(a) AS a", "BIGINT(b) AS b"
    )
    labels_by_pass: list[DataFrame] = []
    while True:
        remaining_edges = _normalize_edges(remaining_edges, edges_in_memory)
        assignments = materialize(
            _choose_labels(remaining_edges, len(labels_by_pass), edges_in_memory)
        )
        labels_by_pass.append(assignments.select("node", "label"))
        if assignments.filter("is_disputed").isEmpty():
            break
        lookups = [
            Lookup(labels_by_pass[-1].toDF(endpoint, f"label_{endpoint}"), [endpoint])
            for endpoint in ("a", "b")
        ]
        remaining_edges = join_lookups(remaining_edges, *lookups).selectExpr(
            "label_a AS a", "label_b AS b"
        )

    labels = labels_by_pass.pop()
    for earlier_labels in reversed(labels_by_pass):
        joined_df = join_lookups(
            earlier_labels, Lookup(labels.toDF("label", "final"), ["label"])
        )
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(final, label) AS label")
        )
    components = aggregate(
        labels.groupBy("label"), component="min(node)", n_nodes="count(*)"
    )
    return join_lookups(labels, Lookup(materialize(components), ["label"])).drop(
        "label"
    )


def with_components(nodes: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``n_nodes`` to ``nodes``; an isolated node is its own component."""
    node_type = dict(nodes.dtypes)[column]
    components = connected_components(edges).selectExpr(
        f"CAST(node AS {node_type}) AS {column}",
        f"CAST(component AS {node_type}) AS component",
        "n_nodes",
    )
    return join_lookups(nodes, Lookup(components, [column])).selectExpr(
        *nodes.columns,
        f"coalesce(component, {column}) AS component",
        "coalesce(n_nodes, 1) AS n_nodes",
    )


def _normalize_edges(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    distinct_edges = materialize(canonical_edges.distinct())
    # Larger partitions let each task contract more of the graph in one pass.
    return distinct_edges.coalesce(distinct_edges.count() // edges_in_memory + 1)


def _choose_labels(edges: DataFrame, pass_no: int, edges_in_memory: int) -> DataFrame:
    """Assign each node its lowest-ranked candidate label.

    If no node has conflicting candidates (``is_disputed``), both endpoints of every edge share a
    label and the algorithm has converged.
    """
    ranked_edges = edges.selectExpr(
        "*",
        *(f"xxhash64({pass_no}, {endpoint}) AS rank_{endpoint}" for endpoint in "ab"),
    )
    contract = partial(_contract_partition, edges_in_memory=edges_in_memory)
    candidate_labels = ranked_edges.mapInArrow(contract, "node bigint, offer bigint")
    return aggregate(
        candidate_labels.groupBy("node"),
        label=f"min_by(offer, xxhash64({pass_no}, offer))",
        is_disputed="min(offer) != max(offer)",
    )


def _contract_partition(
    batches: Iterable[pa.RecordBatch], edges_in_memory: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_in_memory):
            buffer.append(batch.slice(start, edges_in_memory))
            n_buffered += buffer[-1].num_rows
            if n_buffered >= edges_in_memory:
                yield _union_find(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _union_find(pa.Table.from_batches(buffer))


def _union_find(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorized union-find. Hashing a 64-bit integer is injective, so ranks are distinct."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    _, first_indexes, node_indexes = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indexes]
    pairs = node_indexes.reshape(2, -1)
    root = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch({"node": nodes, "offer": nodes[root]})
