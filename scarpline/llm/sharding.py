"""Range-partition records into size-balanced shards using sampled splitters.

Records are ordered by key and id. Splitters are taken from the quantiles of a size-weighted sample,
one aggregation computes the exact size of each range, and oversized ranges are resampled and split
again. Consecutive ranges are then grouped into shards. Records are processed only with built-in
DataFrame functions, and the data collected to the driver scales with the number of shards and
tasks, not the number of records.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from scarpline.sources.folders import ensure_checkpoint_dir, next_version_folder

DOCUMENT_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

# Initial number of ranges per shard, and the minimum split count for an oversized range.
FAN_OUT = 16
SAMPLES_PER_RANGE = 12

LEAST_LONG, GREATEST_LONG = -(2**63), 2**63 - 1


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    id_column: str = "doc_id",
    tolerance: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous zero-based position in the shard.

    Shards and slots are ordered by the integer ``key``, then by id. A shard's total ``size``
    differs from the mean by at most ``tolerance`` times the mean or the size of the largest record,
    whichever is greater. Records with the same key stay in one shard unless their total size
    exceeds that bound, so a hot key is split across as many shards as needed.

    Null keys and ids sort first, and a size that is null or below 1 is treated as 1. Rows with the
    same key and id are treated as one large record and get consecutive slots. Empty input gives
    empty output. Other columns are preserved; existing ``shard`` or ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    ensure_checkpoint_dir(records.sparkSession)
    key = F.coalesce(key.cast("long"), F.lit(LEAST_LONG))
    record_id = F.coalesce(F.col(id_column).cast("long"), F.lit(LEAST_LONG))
    size = F.greatest(size.cast("long"), F.lit(1))
    weights = records.select(
        key.alias("key"), record_id.alias("id"), size.alias("size")
    )
    splitters, range_stats = _choose_splitters(
        weights.checkpoint(), shards, tolerance, seed
    )

    # Assign each range to the shard that contains its byte midpoint.
    total_size = sum(stats.size for stats in range_stats)
    range_to_shard = [0] * (len(splitters) + 1)
    first_slot = [0] * (len(splitters) + 1)
    offset, rows_per_shard = 0, Counter()
    for stats in range_stats:
        shard = (2 * offset + stats.size) * shards // (2 * total_size)
        range_to_shard[stats.range], first_slot[stats.range] = (
            shard,
            rows_per_shard[shard],
        )
        offset += stats.size
        rows_per_shard[shard] += stats.rows

    bucketed = records.withColumns(
        {
            "shard": _find_range_index(splitters, key, record_id),
            "slot": F.struct(key.alias("key"), record_id.alias("id")),
        }
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("shard").orderBy("slot")) - 1
    )
    return bucketed.withColumn(
        "slot",
        F.get(_array_literal(first_slot, "long"), F.col("shard")) + index_in_range,
    ).withColumn("shard", F.get(_array_literal(range_to_shard, "int"), F.col("shard")))


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Send an array literal to the JVM in one call, since ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _find_range_index(
    splitters: list[tuple[int, int]], key: Column, record_id: Column
) -> Column:
    """Count the sorted splitters that are less than a record's (key, id), using binary search."""
    if not splitters:
        return F.lit(0)
    keys, ids = (_array_literal(values, "long") for values in zip(*splitters))

    def advance(index: Column, step: Column) -> Column:
        probe_key = F.get(keys, index + step - 1)
        probe_id = F.get(ids, index + step - 1)
        is_below = (probe_key < key) | ((probe_key == key) & (probe_id < record_id))
        return F.when(is_below, index + step).otherwise(index)

    steps = [2**power for power in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _choose_splitters(
    weights: DataFrame, shards: int, tolerance: float, seed: int
) -> tuple[list[tuple[int, int]], list[Row]]:
    """Return the splitters, as inclusive (key, id) upper bounds, and non-empty range statistics."""
    num_tasks = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters: list[tuple[int, int]] = []
    while True:
        bucketed = weights.withColumn(
            "range", _find_range_index(splitters, F.col("key"), F.col("id"))
        )
        range_stats = sorted(
            bucketed.groupBy("range")
            .agg(
                F.sum("size").alias("size"),
                F.count("*").alias("rows"),
                F.max("size").alias("largest"),
                F.min("key").alias("first_key"),
                F.max("key").alias("last_key"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
            .collect()
        )
        oversized = _find_oversized_ranges(
            range_stats, shards, max(FAN_OUT * shards, 4 * num_tasks), tolerance
        )
        if not oversized:
            return splitters, range_stats

        # Sample records with probability proportional to size; each sample is weighted by at least
        # the sampling interval in bytes. Sampling is hash-based, so task retries are deterministic.
        intervals = [None] * (len(splitters) + 1)
        for stats, count in oversized.items():
            intervals[stats.range] = stats.size / (count * SAMPLES_PER_RANGE)
        interval = F.get(_array_literal(intervals, "double"), F.col("range"))
        uniform = (
            F.pmod(F.xxhash64("key", "id", F.lit(seed + len(splitters))), 2**52) + 1
        ) / 2**52
        sampled = (
            bucketed.filter(uniform * interval <= F.col("size"))
            .groupBy("range", "key", "id")
            .agg(F.sum(F.greatest("size", interval)).alias("weight"))
        )
        samples = defaultdict(list)
        for sample in sorted(sampled.collect()):
            samples[sample.range].append(sample)
        new_splitters = (
            _quantile_splitters(stats, samples[stats.range], count)
            for stats, count in oversized.items()
        )
        splitters = sorted(set(splitters).union(*new_splitters))


def _find_oversized_ranges(
    range_stats: list[Row], shards: int, target_ranges: int, tolerance: float
) -> dict[Row, int]:
    """Map each splittable range too large for a task or a shard boundary to its split count."""
    total = sum(stats.size for stats in range_stats)
    largest_record = max((stats.largest for stats in range_stats), default=0)
    slack = tolerance * total / shards
    split_counts = {}
    for stats, end in zip(range_stats, accumulate(stats.size for stats in range_stats)):
        crosses_shard = (end - stats.size) * shards // total < (
            end * shards - 1
        ) // total
        is_oversized = stats.size > 3 * total / target_ranges or (
            crosses_shard and stats.size > slack
        )
        is_hot_key = stats.first_id < stats.last_id and stats.size > max(
            slack, largest_record
        )
        if is_oversized and (stats.first_key < stats.last_key or is_hot_key):
            split_counts[stats] = max(
                FAN_OUT, math.ceil(stats.size * target_ranges / total)
            )
    return split_counts


def _quantile_splitters(
    stats: Row, samples: list[Row], num_splits: int
) -> set[tuple[int, int]]:
    """Return splitters at the quantiles of a range's sorted sample; at least one splits it."""
    selected = []
    if samples:
        cum_weights = np.cumsum([sample.weight for sample in samples])
        quantiles = np.searchsorted(
            cum_weights, cum_weights[-1] * np.arange(1, num_splits) / num_splits
        )
        selected = [samples[position] for position in quantiles]
    if stats.first_key == stats.last_key:
        return {
            (stats.first_key, stats.first_id),
            *((row.key, row.id) for row in selected),
        }

    # Isolate a hot key that spans several quantiles in its own range, so it can be split by id.
    key_counts = Counter(row.key for row in selected)
    hot_key_bounds = [
        key - 1 for key, count in key_counts.items() if count > 1 and key > LEAST_LONG
    ]
    return {
        (key, GREATEST_LONG) for key in (stats.first_key, *key_counts, *hot_key_bounds)
    }


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shard and slot of every document across 40 shards balanced by byte size.

    The shard key is a hash of the text, which mixes sources and keeps identical texts adjacent.
    """
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        documents, DOCUMENT_SHARDS, F.col("text_hash"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def write_document_shards(
    spark: SparkSession, sf_dir: str, out_dir: str, shards: int = DOCUMENT_SHARDS
) -> DataFrame:
    """Write the documents under ``out_dir/shards``, partitioned by shard, and read them back."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD_BYTES
    hashed = documents.withColumn("shard", F.xxhash64("text"))
    sharded = assign_shards(hashed, shards, F.col("shard"), size)
    output_path = next_version_folder(spark, f"{out_dir}/shards")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
    return spark.read.schema(sharded.schema).parquet(output_path)
