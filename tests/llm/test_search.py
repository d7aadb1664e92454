"""Test bit-sliced arithmetic and top-k search against plain integer arithmetic."""

from random import Random

import numpy as np
import pytest

from shelfline.llm import bitslices
from shelfline.llm.search import build_index, quantize, search_top_k
from tests.compare import assert_same_rows, rows

VECTOR_SCHEMA = "vec_id long, vector array<bigint>"


def brute_force(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return results


@pytest.mark.parametrize("magnitude, width", [(1, 4), (64, 16), (2**29, 64)])
def test_bit_sliced_weighted_sums_match_inner_products(magnitude, width):
    random = np.random.default_rng(width)
    matrix, weights = (
        random.integers(-magnitude, magnitude, (num_rows, 5), endpoint=True)
        for num_rows in (130, 20)
    )
    sums = bitslices.weighted_sums(bitslices.bit_slice_columns(matrix), weights, width)
    query_indices, top_indices = bitslices.top_k_rows(
        sums, bitslices.to_bitmaps(np.ones((20, 130), bool)), 7
    )
    scores = weights @ matrix.T
    assert (
        top_indices.reshape(20, 7).tolist()
        == np.sort(np.argsort(-scores, kind="stable")[:, :7]).tolist()
    )
    assert (
        bitslices.read_values(sums, query_indices, top_indices).tolist()
        == scores[query_indices, top_indices].tolist()
    )


@pytest.mark.parametrize("k", [5, 500])
def test_search_across_blocks_and_batches_matches_brute_force(spark, as_if_large, k):
    random = Random(k)
    vectors = {
        vec_id: [random.randint(-3, 3) for _ in range(random.randint(0, 4))]
        for vec_id in range(-50, 100)
    }
    vectors |= {vec_id: [2, 2, 2] for vec_id in range(100, 200)}
    vectors_df = spark.createDataFrame(
        [*vectors.items(), (100, [2, 2, 2]), (110, [9])], VECTOR_SCHEMA
    )
    result_df = search_top_k(
        build_index(vectors_df, block_rows=70),
        vectors_df.filter("vec_id % 10 = 0"),
        k,
        batch_rows=8,
    )
    assert_same_rows(result_df, brute_force(vectors, list(range(-50, 200, 10)), k))


def test_quantize_drops_invalid_embeddings(spark):
    invalid_rows = [
        (2, None),
        (3, [None, 1.0]),
        (4, [float("nan")]),
        (5, [0.0, float("-inf")]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [(1, [0.5, -0.001, 0.0]), *invalid_rows], "vec_id long, embedding array<float>"
    )
    assert rows(quantize(embeddings_df)) == [(1, [32, -1, 0])]


def test_search_handles_single_row_and_empty_indexes(spark):
    single_row_df = spark.createDataFrame([(0, [3])], VECTOR_SCHEMA)
    index = build_index(single_row_df)
    assert (
        rows(search_top_k(index, single_row_df))
        == []
        == rows(search_top_k(build_index(single_row_df.limit(0)), single_row_df))
    )
    assert rows(search_top_k(index, single_row_df, skips_own=False)) == [(0, 1, 0, 9)]
