import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scarpline.llm import whitening
from scarpline.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    whitened_embeddings,
)
from tests.compare import physical_plan

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial using Faddeev-LeVerrier, constant term first."""
    identity = np.eye(len(matrix), dtype=object)
    coefficients, power = [1], identity * 0
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * identity)
        coefficients.append(-power.trace() // step)
    return coefficients[::-1]


def vectors(table, rows):
    return table(list(enumerate(np.asarray(rows, object).tolist())), VECTOR_SCHEMA)


def test_hessenberg_reduction_handles_zero_pivots():
    rng = np.random.default_rng(1)
    primes = [3, 5, 7, 33_554_393]
    for size in (1, 2, 3, 5, 9) * 6:
        matrix = rng.choice([0, 0, 1, -2, 15, 10**12], (size, size)).astype(object)
        expected = [
            [value % prime for value in reference_characteristic_polynomial(matrix)]
            for prime in primes
        ]
        assert whitening._polynomials_modulo(matrix, primes).tolist() == expected


def test_moments_and_polynomial_are_exact_over_full_int64_range(
    spark, table, monkeypatch
):
    monkeypatch.setattr(whitening, "ROWS_AT_ONCE", 3)
    rows = np.random.default_rng(2).integers(-(2**63), 2**63, (40, 5)).astype(object)
    rows[0], rows[1] = -(2**63), 2**63 - 1
    augmented = np.column_stack([rows, np.ones(40, object)])
    moments = whitening.exact_moments(vectors(table, rows).repartition(3), 5)
    assert moments.tolist() == (augmented.T @ augmented).tolist()
    assert whitening.characteristic_polynomial(
        spark, moments
    ) == reference_characteristic_polynomial(moments)


def test_isolate_root_separates_close_roots_and_detects_multiplicity():
    roots = [10**30 + 1, 10**30, 64, 64, 64, 3, 1, 0, 0]
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    for rank, expected in enumerate(roots[:-2]):
        root, ranks = whitening.isolate_root(polynomial, rank)
        assert abs(root / expected - 1) < Fraction(1, 2**127)
        assert list(ranks) == [i for i, value in enumerate(roots) if value == expected]


def test_whitened_embeddings_match_numpy_eigensolver(spark, tiny_dir):
    embeddings = pq.read_table(f"{tiny_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(embeddings["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    centred = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x) ** 3)
    expected = (centred / len(x) @ eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]

    query = whitened_embeddings(spark, tiny_dir)
    result = query.toPandas().sort_values(["vec_id", "component"])
    actual = {
        name: column.to_numpy().reshape(len(x), 32) for name, column in result.items()
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-9
    assert np.allclose(
        actual["explained"], eigenvalues[:-33:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert (actual["deviation"].T == (centred**2).sum(axis=1)).all()
    assert (actual["component"] == range(1, 33)).all() and (actual["n"] == len(x)).all()
    assert result.identity_error.nunique() == 1 and result.identity_error.max() < 1e-12
    assert "Exchange" not in physical_plan(query)


def test_handles_repeated_eigenvalues_and_rank_deficiency(table):
    corners = [(a, b, c) for a in (-1, 1) for b in (-1, 1) for c in (-3, 3)]
    df = vectors(table, [(a + b, a - b, c, c, 7) for a, b, c in corners])
    model = fit_whitening(df)
    assert model.eigenvalues.tolist() == [18, 2, 2]
    assert np.allclose(model.components @ model.components.T, np.eye(3), atol=1e-15)
    assert identity_error(whiten(df, model), 3) < 1e-14
    assert fit_whitening(df, components=2).eigenvalues.tolist() == [18, 2]


def test_ill_conditioned_fit_is_accurate_and_independent_of_partitioning(table):
    rng = np.random.default_rng(3)
    ill_conditioned = rng.integers(-(10**10), 10**10, (300, 1)) + rng.integers(
        -1, 2, (300, 3)
    )
    df = vectors(table, ill_conditioned + 2**62)
    model = fit_whitening(df)
    repartitioned_model = fit_whitening(df.repartition(5))
    assert model.eigenvalues[0] / model.eigenvalues[2] > 1e19
    assert identity_error(whiten(df, model), 3) < 1e-5
    assert all(
        np.array_equal(left, right) for left, right in zip(model, repartitioned_model)
    )


def test_invalid_embeddings_are_skipped(spark, table, tmp_path):
    valid = [[0.0, 1.0], [1.0, 0.5], [1.0, 0.5], [-0.01, 0.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [-math.inf, 0.0],
        [1e30, 0.0],
    ]
    df = table(list(enumerate(valid + invalid)), "vec_id long, embedding array<float>")
    extra_columns = {name: F.lit("own") for name in ("vector", "whitened", "n", "a.b")}
    df.withColumns(extra_columns).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = sorted(whitened_embeddings(spark, str(tmp_path)).collect())
    assert [row[:3] for row in result] == [
        (n, component, 4) for n in range(4) for component in (1, 2)
    ]
    assert (
        result[0].deviation == 127**2 + 128**2
        and result[6].deviation == 131**2 + 128**2
    )
    assert result[2].whitened == result[4].whitened and result[0].identity_error < 1e-12


def test_whiten_preserves_all_rows_and_other_columns(table):
    df = table(
        [(1, [0]), (2, [2]), (2, [2]), (None, [0]), (3, None), (4, [1, 1])],
        VECTOR_SCHEMA,
    )
    df = df.withColumns({"a.b": F.lit("own"), "whitened": F.lit("old")})
    result = whiten(df, fit_whitening(df))
    assert result.columns == df.columns
    assert [row.whitened for row in result.collect()] == [
        [-1],
        [1],
        [1],
        [-1],
        None,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, table, tmp_path, rows):
    embeddings = table(list(enumerate(rows)), "vec_id long, embedding array<float>")
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("count", [0, 1, 9])
def test_model_round_trips_through_parquet_exactly(spark, table, out_dir, count):
    entries = np.random.default_rng(4).integers(-99, 99, (count, 3)) + 2**62
    model = fit_whitening(vectors(table, entries), components=2)
    model.to_table(spark).write.parquet(out_dir)
    loaded_model = whitening.Whitening.from_table(spark.read.parquet(out_dir))
    assert loaded_model.sums == model.sums
    assert all(np.array_equal(left, right) for left, right in zip(model, loaded_model))


def test_deviations_that_overflow_long_are_exact_as_decimals(table):
    entries = (
        np.random.default_rng(5).integers(-(10**16), 10**16, (7, 3)).astype(object)
    )
    df = vectors(table, entries)
    vector = F.col("vector")
    model = fit_whitening(df)
    deviation_columns = (
        whitening.scaled_deviation(vector, model, dtype)
        for dtype in ("long", "decimal(38, 0)")
    )
    expected = ((7 * entries - entries.sum(axis=0)) ** 2).sum(axis=1)
    assert df.select(*deviation_columns).collect() == [
        (None, exact) for exact in expected
    ]


def test_incremental_moment_updates_match_full_refit_exactly(spark, table, out_dir):
    rng = np.random.default_rng(6)
    first_batch, second_batch = rng.integers(-99, 99, (2, 30, 4))
    outliers = rng.integers(-(2**62), 2**62, (3, 4)).tolist()
    invalid = [[None, 1, 2, 3], [1], None]
    changes = [
        ([*first_batch.tolist(), *outliers, *invalid], False),
        (second_batch, False),
        (outliers, True),
    ]
    for rows, removed in changes:
        moments = whitening.build_moment_table(vectors(table, rows), 4, removed=removed)
        moments.write.mode("append").parquet(out_dir)
    model = whitening.fit_from_moments(spark.read.parquet(out_dir))
    refitted_model = fit_whitening(
        vectors(table, np.vstack([first_batch, second_batch]))
    )
    assert model.rows == 60
    assert all(
        np.array_equal(left, right) for left, right in zip(model, refitted_model)
    )


def test_cancelled_moments_give_empty_model_and_inconsistent_moments_raise(table):
    rows = [[0, 0], [9, 9], [-9, -9], [4, 4]]
    added_moments = whitening.build_moment_table(vectors(table, rows), 2)

    def fit_without(removed_rows: list):
        removed_moments = whitening.build_moment_table(
            vectors(table, removed_rows), len(removed_rows[0]), removed=True
        )
        return whitening.fit_from_moments(added_moments.union(removed_moments))

    assert fit_without(rows).rows == 0
    for never_added in ([[1, -1]], [[99, 0]], rows * 2, [[1, 2, 3]]):
        with pytest.raises(ValueError):
            fit_without(never_added)
