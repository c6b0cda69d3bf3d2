"""Cluster exact and near-duplicate documents using weighted MinHash over TF-IDF shingles.

Exact duplicates are removed first. Documents that share an LSH band from ``weighted_minhash`` are
then joined by an edge if their exact weighted Jaccard similarity meets the threshold, and each
connected component is a cluster. Buckets are never truncated or expanded into all pairs:

1. Each document is indexed in one bounded-size cell, a hash partition of its largest bucket.
2. Each bucket's representative (``is_typical``) probes the cells that hold the bucket's other
   documents. This resolves a group of near-duplicates in time linear in its size.
3. If a bucket still spans multiple clusters, the documents outside its largest cluster also probe
   those cells.

A pair within a bucket is skipped only if it is already known to be in the same cluster, so the
result matches an all-pairs comparison of each bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from starmart.llm.support.arrays import lengths_to_offsets, expand_runs
from starmart.llm.support.tables import broadcast_if_small, checkpoint_and_resize
from starmart.llm.weighted_minhash import (
    BLOCK_TOKENS,
    ROUNDING_TOLERANCE,
    SimilarityConfig,
    sketch_texts,
)
from starmart.operators.components import connected_components
from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups

CELL_SHINGLES = 200_000

_EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_tokens: int = BLOCK_TOKENS,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Assign each document in ``docs`` (``doc_id``, ``text``) to a duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the smallest ID in the cluster) and ``is_duplicate`` (true for
    all other members). Tokenization splits on whitespace and is case-insensitive. Null text is
    treated as empty, and texts without tokens match only exact duplicates. Rows with a null ID are
    dropped. Rows that share an ID are treated as one document and produce one output row.
    """
    texts_df = docs.filter("doc_id IS NOT NULL").selectExpr(
        "BIGINT(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    canonical_ids_df = _map_exact_duplicates(texts_df)
    vectors_df = sketch_texts(
        _select_retained_docs(texts_df, canonical_ids_df, "doc_id = original"),
        similarity,
        block_tokens,
    )
    members_df = _assign_buckets(vectors_df, cell_shingles)

    def find_edges(members_df: DataFrame, probe_condition: str) -> DataFrame:
        return checkpoint_and_resize(
            _verify_candidate_pairs(
                vectors_df, members_df, probe_condition, similarity.threshold
            )
        )

    edges_df = find_edges(
        members_df.withColumn("class_id", col("doc_id")), "is_typical"
    )
    clusters_df = _cluster_edges(edges_df)
    unresolved_df = _find_unresolved_members(members_df, clusters_df)
    if not unresolved_df.isEmpty():
        extra_edges_df = find_edges(unresolved_df, "class_id != largest_class")
        if not extra_edges_df.isEmpty():
            clusters_df = _cluster_edges(edges_df.union(extra_edges_df))

    clustered_df = join_lookups(
        canonical_ids_df, Lookup(clusters_df.toDF("original", "class_id"), ["original"])
    )
    return clustered_df.selectExpr(
        "doc_id", "coalesce(class_id, original) AS class_id"
    ).withColumn("is_duplicate", col("doc_id") != col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest ID in each cluster."""
    clusters_df = cluster_near_duplicates(docs, similarity)
    row_counts_df = aggregate(docs.groupBy("doc_id"), n_rows="count(*)")
    decisions_df = checkpoint_and_resize(
        clusters_df.join(row_counts_df, "doc_id").filter("is_duplicate OR n_rows > 1")
    )
    return _select_retained_docs(
        docs.filter("doc_id IS NOT NULL"), decisions_df, "NOT is_duplicate"
    )


def _select_retained_docs(
    docs: DataFrame, decisions_df: DataFrame, keep_condition: str
) -> DataFrame:
    """Return one row per retained document. Only those with ``n_rows`` > 1 need a shuffle."""
    excluded_ids_df = decisions_df.filter(
        f"NOT ({keep_condition}) OR n_rows > 1"
    ).select("doc_id")
    retained_df = docs.join(broadcast_if_small(excluded_ids_df), "doc_id", "left_anti")
    duplicate_ids_df = decisions_df.filter(f"({keep_condition}) AND n_rows > 1").select(
        "doc_id"
    )
    if not duplicate_ids_df.isEmpty():
        duplicate_rows_df = docs.join(
            broadcast_if_small(duplicate_ids_df), "doc_id", "left_semi"
        )
        retained_df = retained_df.union(duplicate_rows_df.dropDuplicates(["doc_id"]))
    return retained_df.to(docs.schema)


def _map_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``n_rows`` and ``original``, the smallest ID with identical text."""
    digests_df = checkpoint_and_resize(
        texts_df.selectExpr("doc_id", "xxhash64(text) AS hash", "crc32(text) AS crc")
    )
    digest_stats_df = aggregate(
        digests_df.groupBy("hash", "crc"), first="min(doc_id)", n="count(*)"
    )
    canonical_lookup = Lookup(
        checkpoint_and_resize(digest_stats_df.filter("n > 1").drop("n")),
        ["hash", "crc"],
    )
    grouped_by_id = join_lookups(digests_df, canonical_lookup).groupBy("doc_id")
    return checkpoint_and_resize(
        aggregate(
            grouped_by_id, n_rows="count(*)", original="min(coalesce(first, doc_id))"
        )
    )


def _assign_buckets(vectors_df: DataFrame, cell_shingles: int) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``cell`` and ``is_typical`` for non-singleton buckets."""
    exploded_df = vectors_df.selectExpr(
        "doc_id",
        "size(shingles) AS n_shingles",
        "shared_weight / total_weight AS shared",
        "explode(buckets) AS bucket",
    )
    bucket_stats_df = aggregate(
        exploded_df.groupBy("bucket"),
        n_texts="count(*)",
        n_cells=f"ceil(sum(n_shingles) / {cell_shingles})",
        typical="max_by(doc_id, shared)",
    )
    joined_df = join_lookups(
        exploded_df,
        Lookup(
            checkpoint_and_resize(bucket_stats_df.filter("n_texts > 1")), ["bucket"]
        ),
    )
    largest_bucket = F.max(struct("n_texts", "bucket", "n_cells")).over(
        Window.partitionBy("doc_id")
    )
    return checkpoint_and_resize(
        joined_df.filter("n_texts IS NOT NULL")
        .withColumn("home", largest_bucket)
        .selectExpr(
            "bucket",
            "doc_id",
            "xxhash64(home.bucket, pmod(xxhash64(doc_id), home.n_cells)) AS cell",
            "doc_id = typical AS is_typical",
        )
    )


def _cluster_edges(edges_df: DataFrame) -> DataFrame:
    return checkpoint_and_resize(
        connected_components(edges_df).selectExpr(
            "node AS doc_id", "component AS class_id"
        )
    )


def _find_unresolved_members(
    members_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Return the non-representative members of buckets in which they span multiple clusters."""
    pending_df = join_lookups(
        members_df.filter("NOT is_typical"), Lookup(clusters_df, ["doc_id"])
    )
    pending_df = pending_df.withColumn("class_id", coalesce("class_id", "doc_id"))
    bucket_stats_df = aggregate(
        pending_df.groupBy("bucket", "class_id").count().groupBy("bucket"),
        n_classes="count(*)",
        largest_class="max_by(class_id, count)",
    )
    unresolved_lookup = Lookup(
        checkpoint_and_resize(bucket_stats_df.filter("n_classes > 1")), ["bucket"]
    )
    return checkpoint_and_resize(
        join_lookups(pending_df, unresolved_lookup).filter("n_classes IS NOT NULL")
    )


def _verify_candidate_pairs(
    vectors_df: DataFrame, members_df: DataFrame, probe_condition: str, threshold: float
) -> DataFrame:
    """Compare the members matching ``probe_condition`` with the other members of their buckets.

    Returns enough edges between cluster IDs to connect every pair that meets the threshold.
    """
    cells_df = members_df.select("bucket", "cell").distinct()
    probes_df = members_df.filter(probe_condition).drop("cell").join(cells_df, "bucket")
    cell_assignments_df = checkpoint_and_resize(
        members_df.selectExpr("cell", "false AS is_visitor", "doc_id", "class_id")
        .union(probes_df.selectExpr("cell", "true", "doc_id", "class_id"))
        .distinct()
    )
    return (
        vectors_df.join(broadcast_if_small(cell_assignments_df), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "is_visitor")
        .mapInArrow(partial(_probe_cells, threshold), "a bigint, b bigint")
    )


@dataclass(frozen=True)
class _DocumentVector:
    cell: int
    is_visitor: bool
    class_id: int
    total_weight: float
    shared_weight: float
    shingles: np.ndarray
    weights: np.ndarray
    buckets: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Iterator[_DocumentVector]:
        scalar_fields = (
            "cell",
            "is_visitor",
            "class_id",
            "total_weight",
            "shared_weight",
        )
        list_columns = [batch[name] for name in ("shingles", "weights", "buckets")]
        for index, values in enumerate(
            zip(*(batch[name].to_pylist() for name in scalar_fields))
        ):
            yield cls(
                *values, *(column[index].values.to_numpy() for column in list_columns)
            )


class _CellIndex:
    """In-memory index of one cell's documents. Probes (``is_visitor``) are streamed, not stored."""

    def __init__(self, vectors: list[_DocumentVector]) -> None:
        self.classes = np.array([vector.class_id for vector in vectors])
        self.totals = np.array([vector.total_weight for vector in vectors])
        self.shared = np.array([vector.shared_weight for vector in vectors])
        self.buckets = np.stack([vector.buckets for vector in vectors])
        self.weights = np.concatenate([vector.weights for vector in vectors])
        self.lengths = np.array([len(vector.weights) for vector in vectors])
        self.starts = lengths_to_offsets(self.lengths)
        shingles = np.concatenate([vector.shingles for vector in vectors])
        self.vocabulary, self.entries = np.unique(shingles, return_inverse=True)
        self.resident_of = {
            class_id: index for index, class_id in enumerate(self.classes.tolist())
        }

    def meet(self, probe: _DocumentVector, threshold: float) -> np.ndarray:
        """Merge other clusters that match ``probe`` into its cluster and return their IDs."""
        member_index = self.resident_of.get(probe.class_id)
        probe_cluster = (
            probe.class_id if member_index is None else self.classes[member_index]
        )
        min_overlap = (self.totals + probe.total_weight) * (
            threshold / (1 + threshold) - ROUNDING_TOLERANCE
        )
        can_match = np.minimum(self.shared, probe.shared_weight) >= min_overlap
        candidates = np.flatnonzero(can_match & (self.classes != probe_cluster))
        candidates = candidates[(self.buckets[candidates] == probe.buckets).any(axis=1)]
        if len(candidates):
            candidates = candidates[
                self._overlaps(probe, candidates) >= min_overlap[candidates]
            ]
        matched_clusters = np.unique(self.classes[candidates])
        if len(matched_clusters):
            self.classes[np.isin(self.classes, matched_clusters)] = probe_cluster
            self.resident_of.setdefault(probe.class_id, candidates[0])
        return matched_clusters

    def _overlaps(self, probe: _DocumentVector, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's weighted intersection with ``probe`` (sum of minimum weights)."""
        vocab_indices = np.searchsorted(self.vocabulary, probe.shingles) % len(
            self.vocabulary
        )
        in_vocab = self.vocabulary[vocab_indices] == probe.shingles
        dense_weights = np.zeros(len(self.vocabulary))
        dense_weights[vocab_indices[in_vocab]] = probe.weights[in_vocab]
        pair_indices, offsets = expand_runs(self.lengths[candidates])
        entry_indices = self.starts[candidates][pair_indices] + offsets
        return np.bincount(
            pair_indices,
            np.minimum(
                self.weights[entry_indices], dense_weights[self.entries[entry_indices]]
            ),
        )


def _probe_cells(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vectors = chain.from_iterable(map(_DocumentVector.read, batches))
    for (_, is_probe), group in groupby(
        vectors, lambda vector: (vector.cell, vector.is_visitor)
    ):
        if not is_probe:
            cell_index = _CellIndex(list(group))
            continue
        for probe in group:
            if len(matched_clusters := cell_index.meet(probe, threshold)):
                yield pa.record_batch(
                    [np.full(len(matched_clusters), probe.class_id), matched_clusters],
                    _EDGE_SCHEMA,
                )
