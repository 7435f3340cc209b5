"""PCA whitening of integer embeddings via the scatter matrix's exact characteristic polynomial.

Floating-point covariances depend on task completion order, lose small eigenvalues next to large
ones, and cannot distinguish a zero eigenvalue from a small one. This module defers rounding until
the components are known to more than double precision. Each step is a Spark job:

1. A single pass over the vectors computes the integer scatter matrix ``n * sum(x x') - S S'``,
   which is ``n ** 2`` times their covariance.
2. Each task reduces it to Hessenberg form modulo a batch of primes and computes its characteristic
   polynomial. The Chinese remainder theorem (CRT) recovers the integer coefficients, which also
   give the exact rank.
3. Each task isolates a real root by exact bisection and finds the null space of
   ``scatter - root * I`` by inverse iteration in high-precision decimal arithmetic.

Only the first step scales with the row count; the others depend on the dimension alone. Its sums
can be persisted with ``build_moment_table``, so vectors can be added or removed incrementally
without rescanning the corpus.
"""

import decimal
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
QUANTA_PER_UNIT, QUANTUM_OFFSET = 64, 1_000_000

# Products of two limbs, summed over this many rows, are still exact in a double.
LIMB_BITS, ROWS_AT_ONCE = 20, 1 << 13
# Big-integer sums are shuffled as digits of this width, so billions of partial sums fit in a long.
DIGIT_BITS = 31

# Residues of this size can be multiplied, and 2 ** 13 of the products added, within 64 bits.
PRIME_BITS = 25
# Maximum total number of matrix entries when batching several primes into one reduction.
RESIDUE_BATCH_SIZE = 1 << 16

# Root precision in bits. Roots that are equal at this precision are treated as one repeated root.
ROOT_BITS = 128
INVERSE_ITERATIONS = 3

MODEL_SCHEMA = """
    rows long, sums array<string>, eigenvalues array<double>, explained array<double>,
    components array<double>"""


class Whitening(NamedTuple):
    """A fitted whitening model: the number of ``rows``, their ``sums``, and the top components.

    Each row of ``components`` is a unit eigenvector of the covariance, in descending order of
    ``eigenvalues``. ``explained`` holds each component's explained variance ratio.
    """

    rows: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    explained: np.ndarray
    components: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single row. Sums are strings, as they may overflow a long."""
        row = {name: np.ravel(value).tolist() for name, value in self._asdict().items()}
        row |= {"rows": self.rows, "sums": list(map(str, self.sums))}
        return spark.createDataFrame([row], MODEL_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Whitening":
        """Load a model serialised by ``to_table``, to apply the same transform to new vectors."""
        rows, sums, *arrays = table.select(*cls._fields).first()
        eigenvalues, explained, components = map(np.array, arrays)
        components = components.reshape(len(eigenvalues), len(sums))
        return cls(rows, tuple(map(int, sums)), eigenvalues, explained, components)


def quantise(vector: Column, scale: int = QUANTA_PER_UNIT, offset: int = 0) -> Column:
    """Map each element to ``floor(scale * x) + offset``; null if non-finite or on long overflow."""

    def quantise_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(offset))
        )

    return F.transform(vector, quantise_element)


def _is_valid_vector(vector: Column, dimension: int | Column) -> Column:
    return (F.size(vector) == dimension) & F.forall(vector, F.isnotnull)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


# Integer scatter matrix


def _exact_gram_matrix(rows: np.ndarray) -> np.ndarray:
    """Compute ``rows.T @ rows`` as Python integers, using exact floating-point limb products."""
    width = rows.shape[1]
    limbs = [rows]
    while max(-int(limbs[-1].min()), int(limbs[-1].max())) >> LIMB_BITS:
        limbs[-1:] = limbs[-1] & (1 << LIMB_BITS) - 1, limbs[-1] >> LIMB_BITS
    stacked = np.hstack(limbs).astype(float)
    products = (
        (stacked.T @ stacked)
        .astype(np.int64)
        .astype(object)
        .reshape(len(limbs), width, -1, width)
    )
    indices = range(len(limbs))
    return sum(
        products[i, :, j] << LIMB_BITS * (i + j) for i in indices for j in indices
    )


def build_moment_table(
    vectors: DataFrame,
    dimension: int,
    vector_column: str = "vector",
    removed: bool = False,
) -> DataFrame:
    """Aggregate vectors of length ``dimension`` into a bounded table of sufficient statistics.

    The table stores ``exact_moments`` split into digits. A union of such tables represents all
    their vectors, minus those of tables built with ``removed=True``; see ``fit_from_moments``.
    Vectors that are null, contain a null or have a different length are ignored. The table is empty
    if there are no valid vectors.
    """
    upper = np.triu_indices(dimension + 1)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(upper[0]), object)
        for batch in batches:
            rows = np.pad(
                _to_matrix(batch["vector"], dimension),
                [(0, 0), (0, 1)],
                constant_values=1,
            )
            for start in range(0, len(rows), ROWS_AT_ONCE):
                totals += _exact_gram_matrix(rows[start : start + ROWS_AT_ONCE])[upper]
        signs = np.sign(totals)
        magnitudes = np.abs(totals)
        for shift in range(0, magnitudes.max().bit_length(), DIGIT_BITS):
            digits = (signs * (magnitudes >> shift & (1 << DIGIT_BITS) - 1)).astype(
                np.int64
            )
            entries = np.arange(len(digits))
            shifts = np.full(len(digits), shift)
            yield pa.record_batch({"entry": entries, "shift": shifts, "digit": digits})

    return (
        vectors.select(F.col(vector_column).cast("array<long>").alias("vector"))
        .filter(_is_valid_vector(F.col("vector"), dimension))
        .mapInArrow(sum_moments, "entry long, shift long, digit long")
        .groupBy("entry", "shift")
        .agg((F.sum("digit") * (-1 if removed else 1)).alias("digit"))
        .withColumn("dimension", F.lit(dimension))
    )


def _merge_moments(moment_tables: DataFrame) -> np.ndarray:
    summed = (
        moment_tables.groupBy("dimension", "entry", "shift")
        .agg(F.sum("digit"))
        .toArrow()
    )
    dimensions, entries, shifts, digits = (
        column.to_numpy() for column in summed.columns
    )
    dimension = int(dimensions.max(initial=0))
    if (dimensions != dimension).any():
        raise ValueError("Moments of vectors of different lengths cannot be merged.")
    upper = np.triu_indices(dimension + 1)
    totals = np.zeros(len(upper[0]), object)
    np.add.at(totals, entries, digits.astype(object) << shifts.astype(object))
    moments = np.zeros((dimension + 1, dimension + 1), object)
    moments[upper] = moments[upper[::-1]] = totals
    return moments


def exact_moments(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Return the sum of ``y y'`` over all rows, where ``y`` is ``vector`` with a 1 appended.

    The last row holds the element-wise sums and the vector count. If there are no valid vectors,
    the result is a 1x1 zero matrix.
    """
    return _merge_moments(build_moment_table(vectors, dimension))


# Characteristic polynomial


def _select_crt_primes(bound: int) -> list[int]:
    """Return the largest ``PRIME_BITS``-bit primes, enough for the product to exceed ``bound``."""
    divisors = np.arange(3, math.isqrt(1 << PRIME_BITS) + 1, 2)
    candidates = (n for n in count((1 << PRIME_BITS) - 1, -2) if (n % divisors).all())
    primes, product = [], 1
    while product <= bound:
        primes.append(next(candidates))
        product *= primes[-1]
    return primes


def _polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Compute the characteristic polynomial modulo each prime, constant term first."""
    size = len(matrix)
    prime_idx = np.arange(len(primes))
    moduli = np.array(primes)[:, None]
    reduced = np.stack([(matrix % prime).astype(np.int64) for prime in primes])

    # Reduce to Hessenberg form by zeroing each column below the subdiagonal. Pairing each row
    # operation with its inverse column operation preserves similarity. A column with no pivot
    # needs no elimination.
    for row in range(1, size - 1):
        pivot_row = row + (reduced[:, row:, row - 1] != 0).argmax(axis=1)
        for view in (reduced, reduced.transpose(0, 2, 1)):
            view[prime_idx, row], view[prime_idx, pivot_row] = (
                view[prime_idx, pivot_row],
                view[prime_idx, row],
            )
        pivots = reduced[:, row, row - 1].tolist()
        inverses = np.array(
            [[pow(pivot, p - 2, p)] for pivot, p in zip(pivots, primes)]
        )
        factors = (reduced[:, row + 1 :, row - 1] * inverses % moduli)[:, :, None]
        below = reduced[:, row + 1 :, row - 1 :]
        below[:] = (below - factors * reduced[:, None, row, row - 1 :]) % moduli[
            :, None
        ]
        reduced[:, :, row] += (reduced[:, :, row + 1 :] @ factors)[:, :, 0]
        reduced[:, :, row] %= moduli

    # Derive each leading submatrix's polynomial from the smaller ones by cofactor expansion along
    # its last column, ``k``. ``subdiag_products`` holds the subdiagonal products from each row to k.
    polynomials = np.zeros((len(primes), size + 1, size + 1), np.int64)
    polynomials[:, 0, 0] = 1
    subdiag_products = np.ones((len(primes), size), np.int64)
    for k in range(size):
        subdiag_products[:, :k] = (
            subdiag_products[:, :k] * reduced[:, k, k - 1, None] % moduli
        )
        weights = subdiag_products[:, : k + 1] * reduced[:, : k + 1, k] % moduli
        expansion = (weights[:, None] @ polynomials[:, : k + 1])[:, 0]
        polynomials[:, k + 1] = (
            np.roll(polynomials[:, k], 1, axis=1) - expansion
        ) % moduli
    return polynomials[:, size]


def _distributed_range(spark: SparkSession, items: int) -> DataFrame:
    """Return ``range(items)`` as a DataFrame partitioned across the cluster."""
    return spark.range(
        0, items, 1, max(1, min(items, spark.sparkContext.defaultParallelism))
    )


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Compute the integer coefficients of ``det(t I - scatter)``, constant term first.

    The eigenvalues are non-negative, so the coefficients' absolute values sum to the product of
    (1 + eigenvalue), which is largest when all are equal. This bounds the number of primes needed.
    """
    size = len(scatter)
    primes = _select_crt_primes(2 * (scatter.trace() // size + 2) ** size)
    chunk_size = max(1, RESIDUE_BATCH_SIZE // size**2)

    def compute_residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id in batch["id"].to_pylist():
                chunk_primes = primes[chunk_id * chunk_size :][:chunk_size]
                residues = list(_polynomials_modulo(scatter, chunk_primes))
                yield pa.record_batch({"prime": chunk_primes, "residues": residues})

    chunk_ids = _distributed_range(spark, math.ceil(len(primes) / chunk_size))
    coefficients, modulus = np.zeros(size + 1, object), 1
    for prime, residues in chunk_ids.mapInArrow(
        compute_residues, "prime long, residues array<long>"
    ).collect():
        delta = (np.array(residues, object) - coefficients) % prime
        coefficients += delta * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


# Eigenvalues and eigenvectors


def _taylor_terms(polynomial: list[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the polynomial's value and derivatives at a dyadic point."""
    shift = point.denominator.bit_length() - 1
    terms = [value << shift * power for power, value in enumerate(reversed(polynomial))]
    while terms:
        for i in range(1, len(terms)):
            terms[i] += terms[i - 1] * point.numerator
        yield terms.pop()


def isolate_root(polynomial: list[int], rank: int) -> tuple[Fraction, range]:
    """Return the positive root at zero-based descending ``rank``, and the ranks it occupies.

    All roots are real, so Descartes' rule of signs gives the exact number above a point, including
    multiplicity. Once the interval contains a single root, bisection only needs the value's sign.
    """
    low = Fraction(0)
    high = Fraction(1 << (-polynomial[-2]).bit_length())
    roots_above_low = len(polynomial) - 1
    roots_above_high = 0
    while (high - low) * 2**ROOT_BITS > low:
        middle = (low + high) / 2
        terms = _taylor_terms(polynomial, middle)
        if roots_above_low - roots_above_high == 1:
            roots_above = roots_above_high + (
                (-1) ** roots_above_high * next(terms) < 0
            )
        else:
            roots_above = sum(
                a != b for a, b in pairwise(term > 0 for term in terms if term)
            )
        if roots_above > rank:
            low, roots_above_low = middle, roots_above
        else:
            high, roots_above_high = middle, roots_above
    return (low + high) / 2, range(roots_above_high, roots_above_low)


def null_space(scatter: np.ndarray, root: Fraction, num_vectors: int) -> np.ndarray:
    """Return ``num_vectors`` orthonormal rows in the numerical null space of ``scatter - root I``.

    Uses inverse iteration: solving with the nearly singular matrix amplifies its null space. The
    decimal precision covers ``ROOT_BITS`` plus the root's scale relative to the other eigenvalues.
    """
    size = len(scatter)
    scale_bits = math.ceil(scatter.trace() / root).bit_length()
    with decimal.localcontext(decimal.Context(prec=(ROOT_BITS + scale_bits + 64) // 3)):
        shift = decimal.Decimal(root.numerator) / root.denominator
        lu = scatter - np.eye(size, dtype=object) * shift
        permutation = np.arange(size)
        for k in range(size):
            swap = [k, k + np.abs(lu[k:, k]).argmax()]
            lu[swap], permutation[swap] = lu[swap[::-1]], permutation[swap[::-1]]
            lu[k, k] = lu[k, k] or shift / 2**ROOT_BITS
            trailing = slice(k + 1, size)
            lu[trailing, k] /= lu[k, k]
            lu[trailing, trailing] -= np.outer(lu[trailing, k], lu[k, trailing])

        basis = (
            np.random.default_rng(0)
            .integers(-(2**40), 2**40, (size, num_vectors))
            .astype(object)
        )
        for _ in range(INVERSE_ITERATIONS):
            basis = basis[permutation]
            for row in range(size):
                basis[row] -= lu[row, :row] @ basis[:row]
            for row in reversed(range(size)):
                basis[row] -= lu[row, row + 1 :] @ basis[row + 1 :]
                basis[row] /= lu[row, row]
            for col, vector in enumerate(basis.T):
                # Run Gram-Schmidt twice; the second pass removes rounding error left by the first.
                for _ in range(2):
                    vector -= basis[:, :col] @ (vector @ basis[:, :col])
                    vector /= (vector @ vector).sqrt()
    rows = basis.T.astype(float)
    return (
        rows
        * np.sign(rows[np.arange(num_vectors), np.abs(rows).argmax(axis=1)])[:, None]
    )


# Fit and transform


def fit_whitening(
    vectors: DataFrame, components: int = COMPONENTS, vector_column: str = "vector"
) -> Whitening:
    """Fit the top principal components of integer vectors; use ``quantise`` to convert floats.

    Vectors that are null, empty or contain a null are ignored, as are those not of the most common
    length (the longest wins ties). Duplicate rows are all counted. Zero-variance directions cannot
    be whitened, so the number of components is capped at the exact rank of the covariance, which is
    zero for empty input or a single distinct vector. Repeated eigenvalues get an orthonormal basis
    of their eigenspace. Each component's largest-magnitude entry is positive. The result is
    bit-for-bit identical regardless of row order or partitioning.
    """
    spark = vectors.sparkSession
    vector = F.col("vector")
    vectors = vectors.select(F.col(vector_column).cast("array<long>").alias("vector"))
    valid_vectors = vectors.filter(
        _is_valid_vector(vector, F.size(vector)) & (F.size(vector) > 0)
    )
    dimension = -(
        valid_vectors.agg(F.mode(-F.size(vector), deterministic=True)).first()[0] or 0
    )
    return _fit(spark, exact_moments(vectors, dimension), components)


def fit_from_moments(
    moment_tables: DataFrame, components: int = COMPONENTS
) -> Whitening:
    """Fit a model from a union of ``build_moment_table`` outputs.

    The result is bit-for-bit identical to fitting the remaining vectors directly. Only previously
    added vectors may be removed. Raises ``ValueError`` if removals leave a negative count or
    variance, or if the tables have different vector dimensions.
    """
    return _fit(moment_tables.sparkSession, _merge_moments(moment_tables), components)


def _fit(spark: SparkSession, moments: np.ndarray, components: int) -> Whitening:
    dimension = len(moments) - 1
    num_rows = moments[-1, -1]
    sums = moments[-1, :-1]
    if not dimension or not moments.any():
        return Whitening(0, (), np.zeros(0), np.zeros(0), np.zeros((0, 0)))

    scatter = num_rows * moments[:-1, :-1] - np.outer(sums, sums)
    is_feasible = num_rows > 0 and scatter.diagonal().min() >= 0
    polynomial = characteristic_polynomial(spark, scatter) if is_feasible else []
    # The coefficients alternate in sign if and only if no eigenvalue is negative.
    if not is_feasible or any(
        (-1) ** n * value < 0 for n, value in enumerate(polynomial[::-1])
    ):
        raise ValueError(
            "No vectors have these moments; some were removed that were never added."
        )
    num_components = min(
        components, dimension - next(n for n, value in enumerate(polynomial) if value)
    )

    def compute_eigenpairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank in batch["id"].to_pylist():
                root, ranks = isolate_root(polynomial, rank)
                # For a repeated root, the first rank emits the rows for all of its ranks.
                if rank == ranks.start:
                    ranks = ranks[: num_components - rank]
                    yield pa.record_batch(
                        {
                            "rank": ranks,
                            "eigenvalue": [float(root / num_rows**2)] * len(ranks),
                            "explained": [float(root / scatter.trace())] * len(ranks),
                            "component": list(null_space(scatter, root, len(ranks))),
                        }
                    )

    schema = "rank long, eigenvalue double, explained double, component array<double>"
    eigenpairs = (
        _distributed_range(spark, num_components)
        .mapInArrow(compute_eigenpairs, schema)
        .toArrow()
        .sort_by("rank")
    )
    basis = _to_matrix(eigenpairs["component"].combine_chunks(), dimension)
    variance_stats = (
        eigenpairs["eigenvalue"].to_numpy(),
        eigenpairs["explained"].to_numpy(),
    )
    return Whitening(num_rows, tuple(sums), *variance_stats, basis)


def whiten(
    vectors: DataFrame, model: Whitening, vector_column: str = "vector"
) -> DataFrame:
    """Add ``whitened``: each vector centred, projected on the components and scaled to variance 1.

    The result is null for vectors that are null, contain a null or do not match the model's
    dimension. All rows are kept, including duplicates, and no shuffle is needed. Other columns are
    preserved; an existing ``whitened`` column is overwritten.
    """
    dimension = len(model.sums)
    num_components = len(model.eigenvalues)
    projection = model.components.T / np.sqrt(model.eigenvalues)
    mean_int = np.array([total // model.rows for total in model.sums], np.int64)
    mean_frac = np.array([total % model.rows / model.rows for total in model.sums])

    @F.arrow_udf("array<double>")
    def project(valid_vectors: pa.Array) -> pa.Array:
        # Subtract the mean's integer part exactly, in 32-bit halves to avoid overflow.
        rows = _to_matrix(valid_vectors, dimension)
        high = (rows >> 32) - (mean_int >> 32)
        low = (rows & 2**32 - 1) - (mean_int & 2**32 - 1)
        values = np.einsum(
            "ij,jk->ik", high * 2.0**32 + low - mean_frac, projection
        ).ravel()
        is_null = valid_vectors.is_null()
        end_offsets = (
            np.cumsum(~is_null.to_numpy(zero_copy_only=False)) * num_components
        )
        return pa.ListArray.from_arrays(np.append(0, end_offsets), values, mask=is_null)

    vector = F.col(vector_column).cast("array<long>")
    return vectors.withColumn(
        "whitened", project(F.when(_is_valid_vector(vector, dimension), vector))
    )


def scaled_deviation(
    vector: Column, model: Whitening, result_type: str = "long"
) -> Column:
    """Return exactly ``rows ** 2`` times a valid vector's squared distance from the fitted mean.

    The result is null if it overflows ``result_type``. For unit vectors, a long is enough for about
    forty million rows, and ``decimal(38, 0)`` for any corpus.
    """
    num_rows = F.lit(model.rows).cast(result_type)
    quotients, remainders = (
        F.lit(
            np.array(
                [divmod(total, model.rows)[part] for total in model.sums], np.int64
            )
        )
        for part in (0, 1)
    )

    def centre_and_scale(x: Column, i: Column) -> Column:
        scaled = F.try_multiply(
            num_rows, F.try_subtract(x.cast(result_type), F.get(quotients, i))
        )
        return F.try_subtract(scaled, F.get(remainders, i))

    return F.aggregate(
        F.transform(vector, centre_and_scale),
        F.lit(0).cast(result_type),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def identity_error(whitened: DataFrame, dimension: int) -> float:
    """Return the maximum absolute difference of the ``whitened`` covariance from the identity."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((dimension + 1, dimension + 1))
        for batch in batches:
            rows = np.pad(
                _to_matrix(batch["whitened"], dimension),
                [(0, 0), (0, 1)],
                constant_values=1,
            )
            totals += rows.T @ rows
        yield pa.record_batch(
            {"entry": np.arange(totals.size), "total": totals.ravel()}
        )

    if not dimension:
        return 0.0
    summed = (
        whitened.select("whitened")
        .mapInArrow(sum_moments, "entry long, total double")
        .groupBy("entry")
        # Sum as decimals so the result does not depend on the order in which partial sums arrive.
        .agg(
            F.sum(F.col("total").cast("decimal(38, 18)")).cast("double").alias("total")
        )
        .toArrow()
        .sort_by("entry")
    )
    moments = summed["total"].to_numpy().reshape(dimension + 1, dimension + 1)
    moments = moments / moments[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(dimension)).max())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the whitened values, with one row per valid embedding and principal component.

    ``deviation`` is the vector's ``scaled_deviation`` as a long.
    """
    vector = quantise(F.col("embedding"), QUANTA_PER_UNIT, QUANTUM_OFFSET).alias(
        "vector"
    )
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        "vec_id", vector
    )
    model = fit_whitening(vectors)
    whitened = whiten(vectors, model)
    deviation = scaled_deviation(F.col("vector"), model)
    return (
        whitened.select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id",
            "deviation",
            F.posexplode_outer("whitened").alias("place", "whitened"),
        )
        .filter(F.isnotnull("place"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained), "place").alias("explained"),
            F.lit(identity_error(whitened, len(model.explained))).alias(
                "identity_error"
            ),
        )
    )
