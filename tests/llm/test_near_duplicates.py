import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from starmart.llm.support.arrays import mix64
from starmart.llm.weighted_minhash import WeightedSampler
from starmart.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import row_multiset, settings


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def brute_force_clusters(rows):
    id_by_text = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        id_by_text.setdefault(text or "", doc_id)
    shingles = {}
    for text, doc_id in id_by_text.items():
        words = text.lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = Counter(tuple(words[start : start + 5]) for start in starts)
    doc_freq = Counter(shingle for counts in shingles.values() for shingle in counts)
    vectors = {
        doc_id: {
            s: n * math.sqrt(1 + math.log(len(id_by_text) / doc_freq[s]))
            for s, n in counts.items()
        }
        for doc_id, counts in shingles.items()
    }
    totals = {doc_id: sum(vector.values()) for doc_id, vector in vectors.items()}
    clusters = {doc_id: doc_id for doc_id in vectors}
    for a, b in combinations(vectors, 2):
        common = vectors[a].keys() & vectors[b].keys()
        overlap = sum(min(vectors[a][s], vectors[b][s]) for s in common)
        if overlap and overlap / (totals[a] + totals[b] - overlap) >= 0.8:
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return {
        doc_id: clusters[id_by_text[text or ""]]
        for doc_id, text in rows
        if doc_id is not None
    }


@pytest.mark.parametrize("n_shingles", [3, 40, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(n_shingles):
    rng = np.random.default_rng(1)
    sample = WeightedSampler(200, 0).sample
    collisions, similarities = [], []
    for _ in range(20):
        shingles = mix64(rng.integers(2**63, size=n_shingles, dtype=np.uint64))
        weights_a, weights_b = rng.uniform(0.5, 6, (2, n_shingles))
        collisions.append(
            sample(shingles, weights_a) == sample(shingles[::-1], weights_b[::-1])
        )
        similarities.append(
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert np.mean(collisions) == pytest.approx(np.mean(similarities), abs=0.03)


@pytest.mark.parametrize("limits", [{}, {BROADCAST_LIMIT_SETTING: 0}])
def test_clusters_match_brute_force(spark, limits):
    """Variants near the similarity threshold, split across many small cells, exercise the second pass."""
    base = generate_prose("base", 150)
    chain = [generate_prose("chain", 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [
        *(apply_random_edits(base, 1 + seed % 4, seed) for seed in range(120)),
        *chain,
        *[generate_prose("copied", 30)] * 50,
        *(
            f"{generate_prose('passage', 60)} {generate_prose(seed, 40)}"
            for seed in range(10)
        ),
        *["Two words", "two  WORDS", "words two", "!"],
        apply_random_edits(EDGE_CASE_ROWS[3][1], 50, 0),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    with settings(spark, limits):
        docs = documents(spark, rows, "class_id", "hash", "original")
        results = cluster_near_duplicates(
            docs, block_tokens=5000, cell_shingles=1500
        ).collect()
    expected = brute_force_clusters(rows)
    assert 5 < len({expected[variant] for variant in range(120)}) < 100
    assert row_multiset(results) == row_multiset(
        (doc_id, min_id, doc_id != min_id) for doc_id, min_id in expected.items()
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_prose(1, 300)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 1)),
        (8, None),
        (9, ""),
        (None, "x"),
    ]
    docs = documents(spark, rows, "n_rows").select("n_rows", "text", "doc_id")
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(
        [("noise", text, 5), ("noise", None, 8)]
    )


@pytest.mark.parametrize("rows", [[], [(1, " ")]])
def test_handles_empty_or_blank_corpus(spark, rows):
    assert row_multiset(
        cluster_near_duplicates(documents(spark, rows))
    ) == row_multiset([(1, 1, False)] * len(rows))
