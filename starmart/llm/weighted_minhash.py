"""TF-IDF vectors of word shingles, with weighted MinHash signatures and LSH banding.

Two vectors produce the same sample with a probability equal to their weighted Jaccard similarity.

Based on Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", ICDM 2010.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from starmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    SpanHasher,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    assign_stripes,
    expand_runs,
)
from starmart.llm.support.batches import to_list_array
from starmart.llm.support.parcels import (
    Inbox,
    deliver,
    build_message_schema,
    process_messages,
    build_messages,
)
from starmart.llm.support.tables import checkpoint_and_resize
from starmart.llm.support.text import spaced_words
from starmart.llm.support.token_blocks import (
    TokenBlock,
    read_blocks,
    materialize_token_blocks,
)

# A task uses about 100 bytes of memory per token in its block.
BLOCK_TOKENS = 800_000
# Weight sums that should equal the threshold may differ from it by floating-point error.
ROUNDING_TOLERANCE = 1e-9

_VECTOR_SCHEMA = (
    "doc_id bigint, total_weight double, shared_weight double, shingles array<bigint>,"
    " weights array<double>, buckets array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A shingle of ``shingle_words`` words has weight ``tf * (1 + ln(n_texts / df)) ** idf_power``.
    The default power of 0.5 dampens IDF, so that a text with thousands of variants is not
    downweighted so far relative to their edits that they no longer match it. With the defaults, a
    pair at the threshold shares no band with probability ``(1 - 0.8 ** 5) ** 24``, or 0.00007.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    n_bands: int = 24
    band_samples: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.n_bands, self.band_samples)
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold lies above 0 and up to 1, and all sizes are positive"
            )


class WeightedSampler:
    """Improved consistent weighted sampling (ICWS).

    Each shingle needs three random variables per sample, identical across documents. Separate bit
    ranges of its hash index into precomputed pools, which is far cheaper than generating them.
    """

    _POOL_BITS = 13
    _SLICE = 512

    def __init__(self, n_samples: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << self._POOL_BITS, n_samples)
        self._steps = rng.standard_gamma(2, shape, np.float32)
        self._log_heights = np.log(rng.standard_gamma(2, shape, np.float32))
        self._shifts = rng.random(shape, np.float32)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: per sample, a hash of the argmin shingle and quantized weight."""
        sample_indexes = np.arange(self._steps.shape[1])
        min_log_values = np.full(len(sample_indexes), np.inf, np.float32)
        signature = np.zeros(len(sample_indexes), np.uint64)
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(shingles), self._SLICE):
            chunk = slice(start, start + self._SLICE)
            steps, log_heights, shifts = (
                pool[
                    (shingles[chunk] >> np.uint64(index * self._POOL_BITS)) % len(pool)
                ]
                for index, pool in enumerate(
                    (self._steps, self._log_heights, self._shifts)
                )
            )
            levels = np.floor(log_weights[chunk, None] / steps + shifts)
            log_values = log_heights - steps * (levels - shifts + 1)
            min_indexes = log_values.argmin(axis=0)
            level = levels[min_indexes, sample_indexes].astype(np.int64).view(np.uint64)
            is_lower = log_values[min_indexes, sample_indexes] < min_log_values
            signature = np.where(
                is_lower,
                mix64(shingles[chunk][min_indexes] + level * GOLDEN_RATIO_64),
                signature,
            )
            min_log_values = np.minimum(
                min_log_values, log_values[min_indexes, sample_indexes]
            )
        return signature


def sketch_texts(
    texts: DataFrame, similarity: SimilarityConfig, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return checkpointed vectors for ``texts`` (``doc_id``, ``text``) that may be near-duplicates.

    Document frequencies are exact and cover the whole corpus: each block of documents shuffles its
    counts to hash-range partitions (stripes) and receives the global sums back.

    A shingle unique to one text contributes only to the union of a pair, so a vector stores just
    its shared ``shingles`` and their ``weights``, along with its ``total_weight``. A text whose
    ``shared_weight`` is below ``threshold * total_weight`` cannot match any other and is filtered
    out. ``buckets`` has one LSH key per band, sampled from the shared shingles, so two texts
    collide at least as often as their similarity predicts.
    """
    blocks, n_tokens = materialize_token_blocks(
        texts.select("doc_id", "text"), spaced_words, block_tokens
    )
    n_texts = blocks.agg(F.sum(size("documents"))).first()[0]
    n_stripes = max(1, math.ceil(n_tokens / block_tokens))
    counts = blocks.mapInArrow(
        partial(_emit_doc_frequencies, similarity.shingle_words, n_stripes),
        build_message_schema(shingle="bigint", n_texts="int"),
    )
    doc_frequencies = checkpoint_and_resize(
        process_messages(
            counts, _sum_doc_frequencies, build_message_schema(n_texts="bigint")
        )
    )
    build_vectors = partial(_build_weighted_vectors, similarity, n_texts)
    return checkpoint_and_resize(
        deliver(doc_frequencies, blocks, "block", build_vectors, _VECTOR_SCHEMA)
    )


def _hash_shingles(block: TokenBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every shingle.

    A non-empty text shorter than ``width`` forms a single shingle.
    """
    offsets = lengths_to_offsets(block.lengths)
    doc_indexes, positions = expand_runs(
        np.maximum(block.lengths - width + 1, block.lengths > 0)
    )
    starts = offsets[doc_indexes] + positions
    ends = np.minimum(starts + width, offsets[doc_indexes + 1])
    return doc_indexes, SpanHasher(block.vocabulary[block.tokens])(starts, ends)


def _term_counts(block: TokenBlock, width: int) -> tuple[np.ndarray, ...]:
    """Return a block's sorted distinct shingles and its sparse term counts.

    The counts are three parallel arrays sorted by document: document index, shingle index, count.
    """
    doc_indexes, hashes = _hash_shingles(block, width)
    shingles, shingle_indexes = np.unique(hashes, return_inverse=True)
    pair_keys, counts = np.unique(
        doc_indexes * len(shingles) + shingle_indexes, return_counts=True
    )
    return shingles, *np.divmod(pair_keys, max(len(shingles), 1)), counts


def _emit_doc_frequencies(
    width: int, n_stripes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        shingles, _, shingle_indexes, _ = _term_counts(block, width)
        n_texts = np.bincount(shingle_indexes).astype(np.int32)
        stripes = assign_stripes(shingles, n_stripes)
        yield from build_messages(
            block.number, stripes, shingle=shingles, n_texts=n_texts
        ).to_batches()


def _sum_doc_frequencies(counts: Inbox) -> pa.Table:
    _, shingle_indexes = np.unique(counts["shingle"], return_inverse=True)
    sums = np.bincount(shingle_indexes, counts["n_texts"]).astype(np.int64)
    return build_messages(
        counts.receiver, counts.senders(), n_texts=sums[shingle_indexes]
    )


def _build_weighted_vectors(
    similarity: SimilarityConfig, n_texts: int, row: pa.Table, answers: pa.Table
) -> pa.Table:
    block = TokenBlock.read(row)
    shingles, doc_indexes, shingle_indexes, counts = _term_counts(
        block, similarity.shingle_words
    )
    doc_frequencies = Inbox(answers)["n_texts"][shingle_indexes]
    weights = counts * (1 + np.log(n_texts / doc_frequencies)) ** similarity.idf_power
    total_weights = np.bincount(doc_indexes, weights).astype(np.float64)
    shared_weights = np.bincount(doc_indexes, weights * (doc_frequencies > 1)).astype(
        np.float64
    )

    can_match = (
        shared_weights >= (similarity.threshold - ROUNDING_TOLERANCE) * total_weights
    )
    selected = np.flatnonzero(can_match[doc_indexes] & (doc_frequencies > 1))
    doc_indexes = doc_indexes[selected]
    shingles = shingles[shingle_indexes[selected]]
    weights = weights[selected]
    offsets = np.append(np.flatnonzero(mark_run_starts(doc_indexes)), len(doc_indexes))
    candidate_docs = doc_indexes[offsets[:-1]]
    lengths = np.diff(offsets)

    sampler = WeightedSampler(
        similarity.n_bands * similarity.band_samples, similarity.seed
    )
    signatures = np.zeros(
        (len(candidate_docs), similarity.n_bands, similarity.band_samples), np.uint64
    )
    for signature, (start, end) in zip(signatures, pairwise(offsets)):
        signature.flat = sampler.sample(shingles[start:end], weights[start:end])
    buckets = np.arange(similarity.n_bands, dtype=np.uint64)
    for index in range(similarity.band_samples):
        buckets = mix64(buckets + signatures[:, :, index])
    n_buckets = np.full(len(candidate_docs), similarity.n_bands)
    return pa.table(
        {
            "doc_id": block.documents["doc_id"].take(candidate_docs),
            "total_weight": total_weights[candidate_docs],
            "shared_weight": shared_weights[candidate_docs],
            "shingles": to_list_array(shingles.view(np.int64), lengths),
            "weights": to_list_array(weights, lengths),
            "buckets": to_list_array(buckets.ravel().view(np.int64), n_buckets),
        }
    )
