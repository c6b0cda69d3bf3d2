import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starmart.llm import top_k
from tests.support import row_multiset, make_df

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, k):
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = {
            vec_id: min(
                max(sum(map(int.__mul__, vectors[query_id], vector)), -(2**63)),
                2**63 - 1,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("block_values", [200, top_k.BLOCK_VALUES])
def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, block_values):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-4, 5, (400, 6)) * rng.integers(1, 6, (400, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors |= {
        -20: [0] * 6,
        420: [],
        440: [3, -1],
        460: [2**40] * 6,
        461: [-(2**62)] * 6,
    }
    ignored_rows = [(480, None), (500, [1, None]), (None, [9] * 6), (440, [3, -1])]
    df = make_df(spark, SCHEMA, [*vectors.items(), *ignored_rows])
    df = df.selectExpr("*", "1 AS id", "2 AS block")
    result_df = top_k.top_inner_products(
        df.filter("vec_id % 20 = 0"), df, 7, block_values
    )
    assert row_multiset(result_df) == row_multiset(brute_force_top_k(vectors, 7))


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = make_df(spark, SCHEMA, [(0, [1]), (1, [-2])])
    assert row_multiset(top_k.top_inner_products(df, df, 5)) == row_multiset(
        [(0, 1, 1, -2), (1, 1, 0, -2)]
    )
    assert top_k.top_inner_products(df, df.limit(0), 5).isEmpty()
    assert top_k.top_inner_products(df.limit(0), df.limit(0), 5).isEmpty()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan], [1.0, -math.inf], [1.0, None], None]
    result_df = make_df(spark, "v array<float>", zip(vectors)).select(
        top_k.quantize(col("v"), 64)
    )
    assert [row[0] for row in result_df.collect()] == [[32, -1], None, None, None, None]


def test_bounds_prune_most_inner_products():
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(4000, 32)) * 100 / np.arange(1, 33)).astype(np.int64)
    norms = np.linalg.norm(matrix, axis=1)
    block = pa.table(
        {"vec_id": range(4000), "vector": matrix.tolist(), "length": norms}
    )
    queries = block.slice(0, 50).append_column("to_beat", [[-math.inf] * 50])
    with mock.patch.object(top_k, "_products", wraps=top_k._products) as products_spy:
        assert top_k._TopKSearch(10, np.eye(32), 8).run(queries, block).num_rows == 500
    assert (
        sum(len(call.args[1]) for call in products_spy.call_args_list) < 0.1 * 50 * 4000
    )
