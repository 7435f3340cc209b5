import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scarpline.llm import search
from tests.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantized = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    top_k = []
    for query_id, query in set(quantized):
        ranked = sorted(
            (
                max(
                    1 - 2**63,
                    min(2**63 - 1, -sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in quantized
            if vec_id != query_id
        )
        top_k += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return top_k


def test_multi_block_search_with_ties_and_edge_cases_matches_brute_force(table):
    vectors = np.random.default_rng(3).normal(0, 0.2, (240, 12)).tolist()
    vectors[::3] = [vectors[0]] * 80
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [0.5, None],
        [math.nan],
        [-math.inf],
        [0.3],
        [0.01] * 3000,
    ]
    large_vectors = [[40.0] * 12, [1e12, -3.0], [-1e12, 2.0], [2e12]]
    rows = [
        *enumerate(vectors + edge_cases + large_vectors),
        (None, vectors[1]),
        (7, vectors[7]),
        (7, vectors[7]),
    ]
    df = table(rows, VECTOR_SCHEMA).withColumns(
        {"block": F.lit("x"), "score": F.lit("y")}
    )
    assert_same_rows(
        search.top_inner_products(df, df, k=5, block_rows=70),
        brute_force_top_k(rows, 5),
    )


def test_handles_fewer_than_k_candidates(table):
    df = table([(1, [0.5]), (2, [-0.01])], VECTOR_SCHEMA)
    assert_same_rows(
        search.top_inner_products(df, df), [(1, 1, 2, -32), (2, 1, 1, -32)]
    )
    assert search.top_inner_products(df, table([], VECTOR_SCHEMA)).collect() == []
    assert search.top_inner_products(table([], VECTOR_SCHEMA), df).collect() == []


def test_pruning_bounds_candidate_count_and_retains_true_top_k():
    vectors = np.floor(np.random.default_rng(4).normal(0, 8, (4000, 64))).astype(
        np.int64
    )
    for query_index, candidates in search._ImpactIndex(vectors).possible_members(
        vectors[:50], 20
    ):
        scores = vectors @ vectors[query_index]
        assert set(np.flatnonzero(scores >= np.sort(scores)[-20])) <= set(candidates)
        assert len(candidates) <= search.RESCORED_PER_RESULT * 20


def test_embedding_neighbours_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{small_dir}/embeddings.parquet")
        )
        expected = connection.sql(search.EMBEDDING_NEIGHBOURS_SQL).fetchall()
    assert_same_rows(search.embedding_neighbours(spark, small_dir), expected)
