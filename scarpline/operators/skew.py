"""Joins that keep partitions balanced when the join keys are skewed.

Raster and rainfall data compress to a byte or two per row, so Spark's file-size estimates would
broadcast tables that do not fit in memory. Throughout the library, joins therefore broadcast only
tables whose size is bounded or has been counted, and two large tables use the ``merge`` hint.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline import study
from scarpline.sources.folders import ensure_checkpoint_dir

# Hot keys are detected from a sample, which affects only partitioning and never the result.
SAMPLE_SHARE = 0.01
HOT_KEY_MIN_SAMPLES = 20
MAX_HOT_KEYS = 256

# Salts are hash-partitioned, so several are needed per task to balance the load.
SALTS_PER_TASK = 8

# This many narrow rows can be sorted or aggregated in a few hundred megabytes without spilling.
ROWS_PER_TASK = 1_000_000

# The Bloom filter is blocked into 64-bit words: each key sets a few bits in a single word.
KEYS_PER_BLOOM_WORD = 4
MAX_BLOOM_WORDS = 1_000_000
BLOOM_BITS_PER_KEY = 4


def task_count(spark: SparkSession, row_count: float) -> int:
    """Return the partition count for sorting or aggregating ``row_count`` rows.

    The result is at least ``spark.sql.shuffle.partitions``. Adaptive query execution sizes
    partitions by compressed bytes and never exceeds that setting.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK))


def repartition_by_hash(
    rows: DataFrame, num_partitions: int, keys: list[str]
) -> DataFrame:
    """Repartition by a hash of ``keys``, which is added as the ``deal`` column.

    A later aggregation or window whose keys include ``deal`` reuses this partitioning. With
    floating-point keys alone, Spark would normalise them and shuffle again.
    """
    return rows.withColumn("deal", F.xxhash64(*keys)).repartition(
        num_partitions, "deal"
    )


def _sampled_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.select(*keys).sample(SAMPLE_SHARE, seed=0).groupBy(*keys).count()


def estimate_size_and_skew(rows: DataFrame, keys: list[str]) -> tuple[float, bool]:
    """Return the estimated row count and whether any key is hot, using a single scan."""
    total, max_count = (
        _sampled_counts(rows, keys).agg(F.sum("count"), F.max("count")).first()
    )
    return (total or 0) / SAMPLE_SHARE, (max_count or 0) >= HOT_KEY_MIN_SAMPLES


def find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys among those with thousands of rows, with a sampled ``count``.

    At most ``MAX_HOT_KEYS`` are returned; milder skew is left to adaptive query execution.
    """
    return (
        _sampled_counts(rows, keys)
        .filter(F.col("count") >= HOT_KEY_MIN_SAMPLES)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, lookup_size: int
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table that has few rows per key.

    ``lookup_size`` is an upper bound on the lookup's row count; a row holding an array counts once
    per element. A small lookup is broadcast. Otherwise the hot keys of ``rows`` are salted, with
    more salts for more frequent keys, and only the lookup rows for those keys are replicated.
    Detecting hot keys costs an extra scan of ``rows``. ``how`` is ``inner`` or any left join type.
    """
    if lookup_size <= study.BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), keys, how)

    ensure_checkpoint_dir(rows.sparkSession)
    max_salts = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * SALTS_PER_TASK
    )
    hot_keys = (
        find_hot_keys(rows, keys)
        .select(*keys, F.least("count", F.lit(max_salts)).cast("int").alias("salts"))
        .checkpoint()
    )
    if hot_keys.isEmpty():
        return rows.join(lookup.hint("merge"), keys, how)

    num_salts = F.coalesce("salts", F.lit(1))
    # Adding the partition id gives duplicate rows in consecutive partitions consecutive salts.
    # Unlike rand(), it is stable across task retries.
    salt = F.pmod(
        F.pmod(F.hash(*rows.columns), num_salts) + F.spark_partition_id(), num_salts
    )
    salted = (
        rows.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    replicated = (
        lookup.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("salts")
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def with_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: list[str], lookup_size: int
) -> DataFrame:
    """Add ``may_match``, true for all rows whose keys are in ``lookup`` and a few false positives.

    The key types must match on both sides. ``rows`` is not shuffled, and the broadcast filter is
    capped in size: beyond a few million keys, only the false positive rate grows.
    """
    num_words = min(lookup_size // KEYS_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS)
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 6 * BLOOM_BITS_PER_KEY) % num_words
    mask = F.lit(0).cast("bigint")
    for i in range(BLOOM_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = lookup.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    return (
        rows.join(
            F.broadcast(bloom_filter.checkpoint()),
            word_index == F.col("sieve_word"),
            "left",
        )
        .withColumn("may_match", F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("sieve_word", "sieve_bits")
    )


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, lookup_size: int
) -> DataFrame:
    """Run ``skew_join`` behind a Bloom filter, so that only likely matches are shuffled.

    Use this when ``rows`` is large and few rows match. ``lookup`` is read twice. ``how`` is
    ``inner``, ``left_semi`` or ``left_anti``.
    """
    if lookup_size <= study.BROADCAST_ROWS:
        return skew_join(rows, lookup, keys, how, lookup_size)

    ensure_checkpoint_dir(rows.sparkSession)
    flagged = with_bloom_filter(rows, lookup, keys, lookup_size)
    joined = skew_join(flagged.filter("may_match"), lookup, keys, how, lookup_size)
    if how == "left_anti":
        joined = joined.unionByName(flagged.filter("not may_match"))
    return joined.drop("may_match")


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: list[str], lookup_size: int
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup`` without shuffling ``rows``.

    If ``lookup`` is too large to broadcast, a Bloom filter is used and false positives may remain.
    """
    if lookup_size <= study.BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup.select(*keys)), keys, "left_semi")
    ensure_checkpoint_dir(rows.sparkSession)
    return (
        with_bloom_filter(rows, lookup, keys, lookup_size)
        .filter("may_match")
        .drop("may_match")
    )
