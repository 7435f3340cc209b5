"""Distributed row numbering and exact medians that avoid moving a table or group to one task."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scarpline.operators.skew import skew_join
from scarpline.sources.folders import ensure_checkpoint_dir

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
ROW_BITS = 33

# The quantile sketch's rank error is at most 1 / accuracy of the row count.
SKETCH_ACCURACY = 10_000

# Larger ranges are sampled down to about this many values for sketching. Does not affect results.
SKETCH_SAMPLE_ROWS = 20_000

# A range's distinct values are collected once the sketch bounds it to at most this many rows.
MAX_COLLECTED_ROWS = 10_000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort the rows and add consecutive row numbers without moving them to a single partition.

    Each range partition is numbered independently, then offset by the sizes of the preceding
    partitions. Rows that tie on ``order_by`` should be identical; the source partition ID serves
    as a salt so that a large group of ties can span several partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (
        df.withColumn(output_col, F.spark_partition_id())
        .repartitionByRange(*order_by, output_col)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
        .checkpoint()
    )
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset = F.get(F.lit(np.fromiter(offsets, np.int64)), partition_id)
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**ROW_BITS - 1)
    )


def group_medians(
    df: DataFrame, key: str, columns: Sequence[str], max_groups: int
) -> DataFrame:
    """Return the exact medians of ``columns`` per ``key``, given at most ``max_groups`` keys.

    Values are sorted globally by key, column and value, so a large group spans many tasks. The
    median positions are derived from each group's first and last row numbers.
    """
    values = F.array(*columns).cast("array<double>")
    unpivoted = df.select(key, F.posexplode(values).alias("column", "value")).dropna()
    ordered = add_row_numbers(unpivoted, [key, "column", "value"], "position")
    endpoint_sum = F.min("position") + F.max("position")
    median_positions = (
        ordered.groupBy(key, "column")
        .agg(
            F.array(
                F.shiftright(endpoint_sum, 1), F.shiftright(endpoint_sum + 1, 1)
            ).alias("middles")
        )
        .select(F.explode("middles").alias("position"))
    )
    medians = [
        F.avg(F.when(F.col("column") == index, F.col("value"))).alias(name)
        for index, name in enumerate(columns)
    ]
    median_rows = skew_join(
        ordered, median_positions, ["position"], "inner", 2 * max_groups * len(columns)
    )
    return median_rows.groupBy(key).agg(*medians)


class _ValueRange(NamedTuple):
    """A range of ``size`` column values in [``low``, ``high``], with target ``ranks`` within it."""

    column: str
    low: float
    high: float
    size: int
    ranks: tuple[int, ...]


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> dict[str, float]:
    """Return exact medians keyed by column name, omitting columns with no non-null values.

    Spark's ``median`` gathers every distinct value of a column in one task. Here a quantile sketch
    of a sample estimates a narrow range around the median, and exact counts over all rows verify
    it. Each iteration shrinks the range at least thirtyfold and shuffles a bounded amount of data.

    ``df`` is scanned several times, so it should be a stored table or a checkpoint. ``accuracy``
    and ``max_collected_rows`` trade scans for memory and do not affect the result.
    """
    counts = df.agg(*(F.count(column) for column in columns)).first()
    ranges = [
        _ValueRange(column, -math.inf, math.inf, size, ((size - 1) // 2, size // 2))
        for column, size in zip(columns, counts)
        if size
    ]
    middle_values = defaultdict(list)
    while ranges:
        next_ranges = []
        for value_range, buckets in zip(
            ranges, _split_ranges(df, ranges, accuracy, max_collected_rows)
        ):
            offset = 0
            for bucket in buckets:
                ranks = tuple(
                    r - offset
                    for r in value_range.ranks
                    if 0 <= r - offset < bucket.size
                )
                if ranks and bucket.low == bucket.high:
                    middle_values[value_range.column] += [bucket.low] * len(ranks)
                elif ranks:
                    next_ranges.append(
                        _ValueRange(
                            value_range.column,
                            bucket.low,
                            bucket.high,
                            bucket.size,
                            ranks,
                        )
                    )
                offset += bucket.size
        ranges = next_ranges
    return {
        column: (lower + upper) / 2 for column, (lower, upper) in middle_values.items()
    }


def _split_ranges(
    df: DataFrame, ranges: list[_ValueRange], accuracy: int, max_collected_rows: int
) -> list[list[Row]]:
    """Split each range at two approximate quantiles into ``low``, ``high``, ``size`` buckets."""
    values = [F.col(value_range.column).cast("double") for value_range in ranges]
    samples, sketches, collect_flags = [], [], []
    for index, (value_range, value) in enumerate(zip(ranges, values)):
        fraction = SKETCH_SAMPLE_ROWS / value_range.size
        is_sampled = value.between(value_range.low, value_range.high) & (
            F.rand(index) < fraction
        )
        samples.append(F.when(is_sampled, value).alias(f"span_{index}"))
        # The margin covers twice the sketch error plus four standard errors of the sample.
        margin = 2 / accuracy + (
            2 / math.sqrt(SKETCH_SAMPLE_ROWS) if fraction < 1 else 0
        )
        lower_q = max(value_range.ranks[0] / value_range.size - margin, 0.0)
        upper_q = min((value_range.ranks[-1] + 1) / value_range.size + margin, 1.0)
        sketches.append(
            F.percentile_approx(f"span_{index}", [lower_q, upper_q], accuracy)
        )
        # Once few enough rows lie between the pivots, each distinct value gets its own bucket.
        collect_flags.append(
            2 * (margin + 1 / accuracy) * value_range.size <= max_collected_rows
        )

    estimates = df.select(*samples).agg(*sketches).first()
    pivots = [
        pair or (value_range.low, value_range.high)
        for value_range, pair in zip(ranges, estimates)
    ]
    # Look up bounds in literal arrays to keep the generated code small for any number of ranges.
    bounds = [
        (value_range.low, *pair, value_range.high)
        for value_range, pair in zip(ranges, pivots)
    ]
    low, low_pivot, high_pivot, high = (
        F.get(F.lit(list(limits)), "span") for limits in zip(*bounds)
    )
    value = F.col("value")
    bucket_stats = (
        df.select(F.posexplode(F.array(*values)).alias("span", "value"))
        .filter(value.between(low, high))
        .withColumn("side", F.signum(value - low_pivot) + F.signum(value - high_pivot))
        .withColumn(
            "own",
            F.when(
                F.get(F.lit(collect_flags), "span")
                & value.between(low_pivot, high_pivot),
                value,
            ),
        )
        .groupBy("span", "side", "own")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
    )
    buckets = [[] for _ in ranges]
    for bucket in sorted(bucket_stats.collect(), key=lambda bucket: bucket.low):
        buckets[bucket.span].append(bucket)
    return buckets
