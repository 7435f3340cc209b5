"""Exact top-k search by integer inner product, using impact-ordered indexes.

Candidates are hash-partitioned into blocks, and each block is indexed by the task that searches it.
A posting records a vector's impact (its quantised component) in one dimension; postings with the
same dimension and impact form a segment. Scores are accumulated segment by segment in descending
order of impact. A vector's unprocessed residual bounds how much its score can still change, and a
query terminates early once these bounds leave only a few possible top-k candidates. Those are
rescored exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
SCALE = 64

IMPACT_LEVELS = 63

# Prune after each of these levels; stop once at most RESCORED_PER_RESULT * k candidates remain.
PRUNING_LEVELS = (16, 4, 2)
RESCORED_PER_RESULT = 8

# Number of queries scored in one pass over the segments.
QUERY_BATCH_SIZE = 256


class _ImpactIndex:
    """Inverted index over a block of integer vectors, with segments grouped by impact level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        values = vectors.astype(np.float64)
        self.largest = np.abs(values).max()
        values /= max(1.0, math.ceil(self.largest / IMPACT_LEVELS))
        impacts = np.trunc(values).astype(np.int8)

        self.segments = defaultdict(list)
        for dimension, column in enumerate(impacts.T):
            rows = np.argsort(column, kind="stable")
            for postings in np.split(rows, np.flatnonzero(np.diff(column[rows])) + 1):
                impact = int(column[postings[0]])
                self.segments[abs(impact)].append((dimension, impact, postings))

        # By Cauchy-Schwarz, the norm of a vector's residual bounds its remaining score contribution
        # for a unit-norm query. The margin covers rounding error in the accumulators.
        margin = np.linalg.norm(values, axis=1) * (vectors.shape[1] + 4) * 2.0**-22
        self.unread = {}
        for level in (*PRUNING_LEVELS, 1):
            residual = values - np.where(np.abs(impacts) >= level, impacts, 0)
            self.unread[level] = (np.linalg.norm(residual, axis=1) + margin).astype(
                np.float32
            )

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and rows guaranteed to include its top ``k`` and all ties."""
        norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        weights = np.ascontiguousarray(queries.T / np.maximum(norms, 1.0), np.float32)
        scores = np.zeros((len(self.vectors), len(queries)), np.float32)
        pending = np.arange(len(queries))
        k = min(k, len(self.vectors))
        for level in range(IMPACT_LEVELS, 0, -1):
            for dimension, impact, postings in self.segments[level]:
                scores[postings] += impact * weights[dimension]
            if level not in self.unread:
                continue
            query_scores = np.ascontiguousarray(scores.T)
            threshold = np.partition(query_scores - self.unread[level], -k, axis=1)[
                :, [-k]
            ]
            is_candidate = query_scores + self.unread[level] >= threshold
            is_done = (is_candidate.sum(axis=1) <= RESCORED_PER_RESULT * k) | (
                level == 1
            )
            for i in np.flatnonzero(is_done):
                yield pending[i], np.flatnonzero(is_candidate[i])
            if is_done.all():
                return
            pending = pending[~is_done]
            scores = scores.compress(~is_done, 1)
            weights = weights.compress(~is_done, 1)

    def exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.largest * np.abs(query.astype(np.float64)).sum() < 2**62:
            return self.vectors[rows] @ query
        bigint_scores = self.vectors[rows].astype(object) @ query.astype(object)
        return np.clip(bigint_scores, 1 - 2**63, 2**63 - 1).astype(np.int64)


def _padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = NUM_NEIGHBOURS,
    scale: float = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each component x is quantised to floor(scale * x), and the score is the inner product of the
    quantised vectors. Ties are broken by ascending id, and candidates with the query's own id are
    excluded. Each task searches about ``block_rows`` candidates for about as many queries,
    regardless of how the vectors are distributed.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Scores that overflow 64 bits are clamped.
    Duplicate candidates are ranked separately, and queries with the same id share one ranking.
    If either input is empty, the result is empty. Other columns are ignored.
    """

    def quantise(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        is_valid = F.col(id_column).isNotNull() & F.forall(
            vector, lambda x: F.abs(x) < math.inf
        )
        return df.filter(is_valid).select(
            F.col(id_column).cast("long").alias("id"),
            F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
        )

    def search_block(query_block: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(query_block) and len(block):
            lengths = (
                pc.list_value_length(table["vector"]) for table in (query_block, block)
            )
            width = max(1, *(pc.max(length).as_py() for length in lengths))
            index = _ImpactIndex(_padded_matrix(block["vector"], width))
            query_vectors = _padded_matrix(query_block["vector"], width)
            ids = block["id"].to_numpy()
            query_ids = query_block["id"].to_numpy()
            # Over-fetch to allow for self-matches, which are filtered out after pruning.
            fetch_k = k + np.unique(ids, return_counts=True)[1].max()
            for offset in range(0, len(query_vectors), QUERY_BATCH_SIZE):
                batch = query_vectors[offset : offset + QUERY_BATCH_SIZE]
                for query_idx, rows in index.possible_members(batch, fetch_k):
                    query_id = query_ids[offset + query_idx]
                    rows = rows[ids[rows] != query_id]
                    scores = index.exact_scores(batch[query_idx], rows)
                    top_k = np.lexsort((ids[rows], -scores))[:k]
                    results.append(
                        [np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]]
                    )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    num_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / block_rows))
    blocked_queries = (
        quantise(queries)
        .distinct()
        .withColumn("query_block", F.pmod(F.hash("id"), F.lit(num_query_blocks)))
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_candidate_blocks - 1)))
        )
    )
    blocked_candidates = (
        quantise(candidates)
        .withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
        )
        .withColumn(
            "block", F.pmod(F.hash("id", "vector"), F.lit(num_candidate_blocks))
        )
    )

    # The search is CPU-heavy for its input size, so the partitions must not be coalesced.
    num_tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_keys = ["query_block", "block"]
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        blocked_queries.repartition(num_tasks, *block_keys)
        .groupBy(*block_keys)
        .cogroup(
            blocked_candidates.repartition(num_tasks, *block_keys).groupBy(*block_keys)
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours of each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_inner_products(
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), embeddings
    )


EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""
