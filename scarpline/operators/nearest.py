"""Exact nearest-neighbour join using branch and bound, with no search radius.

Sites are sorted along a Z-order curve and packed bottom-up into an R-tree of bounding boxes. Tree
depth depends only on the number of sites, not on how they cluster, and no node has more than
``FAN_OUT`` children.

All query points traverse the tree together through equi-joins. A full leaf holds k sites, so a box
gives an upper bound on the distance to the k-th nearest site. Each query tracks its tightest bound
and prunes boxes that are farther away. It therefore visits a few hundred entries per level,
regardless of the distance to its nearest site.

An initial greedy descent follows only the most promising box, giving a bound that prunes most other
boxes from the start. Queries stay in their partition as long as the boxes can be broadcast.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.ordering import add_row_numbers
from scarpline.operators.skew import skew_join, task_count
from scarpline.sources.folders import ensure_checkpoint_dir

COORDINATE_COLUMNS = ["latitude", "longitude"]

FAN_OUT = 64

# Approximate number of frontier rows per query, in addition to those for its k nearest sites.
MAX_EXPANDED_ROWS = 4

# Bits per coordinate in the Z-order key, giving a resolution of a few centimetres.
Z_ORDER_BITS = 30


def squared_length(rise: Column, run: Column) -> Column:
    """Return the squared Euclidean length."""
    return rise * rise + run * run


def planar_length(rise: Column, run: Column) -> Column:
    """Return the Euclidean length. Used for both distances and bounds so that rounding matches."""
    return F.sqrt(squared_length(rise, run))


def _z_order() -> Column:
    """Compute the Z-order key by interleaving the bits of latitude and longitude."""
    spread_bits = []
    for name in COORDINATE_COLUMNS:
        scaled = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(name) / 360 + 0.5))
        # Parsing binary digits as base 4 inserts a zero bit between them.
        spread_bits.append(
            F.conv(F.bin(F.floor(scaled * (2**Z_ORDER_BITS - 1))), 4, 10).cast("bigint")
        )
    return 2 * spread_bits[0] + spread_bits[1]


def _build_rtree(
    sites: DataFrame, group_cols: Sequence[str], leaf_size: int
) -> tuple[list[tuple[DataFrame, int]], int]:
    """Return the R-tree levels, root first, each with a row count bound, and the number of sites.

    Each row is a child (``part``) of a ``node``, with its bounding box and site count (``holds``).
    Leaf rows also list their ``sites``: ``leaf_size`` consecutive sites, or fewer at either end.
    """
    min_site = F.min(F.struct(*sites.columns)).alias("site")
    unique_sites = (
        sites.dropna(subset=[*group_cols, *COORDINATE_COLUMNS])
        .groupBy(*group_cols, *COORDINATE_COLUMNS)
        .agg(min_site)
    )
    unique_sites = unique_sites.withColumn("curve", _z_order()).checkpoint()
    group_sizes = unique_sites.groupBy(*group_cols).count()
    num_trees, site_count, max_width = group_sizes.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    site_count = site_count or 0
    max_width = max_width or 0

    edge_axes = {
        "south": "latitude",
        "north": "latitude",
        "west": "longitude",
        "east": "longitude",
    }
    bbox_aggs = [
        *(F.min(edge).alias(edge) for edge in ("south", "west")),
        *(F.max(edge).alias(edge) for edge in ("north", "east")),
        F.sum("holds").alias("holds"),
    ]
    entries = (
        add_row_numbers(
            unique_sites, [*group_cols, "curve", *COORDINATE_COLUMNS], "part"
        )
        .withColumns(
            {
                "holds": F.lit(1),
                **{edge: F.col(axis) for edge, axis in edge_axes.items()},
            }
        )
        .groupBy(*group_cols, F.expr(f"part div {leaf_size}").alias("part"))
        .agg(*bbox_aggs, F.collect_list("site").alias("sites"))
        .checkpoint()
    )
    # Row numbers are global, so a tree may start partway through a box and need one extra.
    max_rows = math.ceil(site_count / leaf_size) + num_trees
    max_width = math.ceil(max_width / leaf_size) + 1
    levels = []
    while max_width > FAN_OUT:
        entries = entries.withColumn("node", F.expr(f"part div {FAN_OUT}"))
        levels.append((entries, max_rows))
        entries = (
            entries.groupBy(*group_cols, F.col("node").alias("part"))
            .agg(*bbox_aggs)
            .checkpoint()
        )
        max_rows = math.ceil(max_rows / FAN_OUT) + num_trees
        max_width = math.ceil(max_width / FAN_OUT) + 1
    root_entries = entries.withColumn("node", F.lit(0).cast("bigint")).checkpoint()
    return [(root_entries, max_rows), *reversed(levels)], site_count


def _find_candidates(
    points: DataFrame,
    sites: DataFrame,
    k: int,
    group_cols: Sequence[str],
    distance_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return a small superset of each point's ``k`` nearest sites, keyed by a ``search`` ID."""
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    point_keys = [*group_cols, *COORDINATE_COLUMNS]
    node_keys = [*group_cols, "node"]
    latitude, longitude = map(F.col, COORDINATE_COLUMNS)
    lat_gaps = F.col("south") - latitude, latitude - F.col("north")
    lon_gaps = F.col("west") - longitude, longitude - F.col("east")
    lower_bound = distance_fn(
        F.greatest(*lat_gaps, F.lit(0.0)), F.greatest(*lon_gaps, F.lit(0.0))
    )
    if k == 1:
        # MINMAXDIST: a site lies on the near edge of one axis, at worst at the other's far end.
        upper_bound = F.least(
            distance_fn(F.greatest(*lat_gaps), F.least(*lon_gaps)),
            distance_fn(F.least(*lat_gaps), F.greatest(*lon_gaps)),
        )
    else:
        upper_bound = F.when(
            F.col("holds") >= k, distance_fn(F.least(*lat_gaps), F.least(*lon_gaps))
        )
    best_bound = F.min(F.least("bound", upper_bound)).alias("bound")
    root = F.lit(0).cast("bigint")
    unbounded = F.lit(math.inf)

    queries = points.select(*point_keys).dropna().distinct()
    queries = queries.withColumn("search", F.monotonically_increasing_id()).checkpoint()
    num_partitions = task_count(spark, queries.count() * (MAX_EXPANDED_ROWS + k))
    levels, site_count = _build_rtree(sites, group_cols, k)

    def join_children(
        frontier: DataFrame, entries: DataFrame, max_rows: int
    ) -> DataFrame:
        # skew_join scans the frontier twice when the lookup table is too large to broadcast.
        if max_rows > study.BROADCAST_ROWS:
            frontier = frontier.checkpoint()
        return skew_join(frontier, entries, node_keys, "inner", max_rows)

    # Fix the partition count so AQE does not coalesce: the data is small only until the join.
    expanded = queries.repartition(num_partitions, "search").withColumns(
        {"node": root, "bound": unbounded}
    )
    best_child = F.min_by(
        "part", lower_bound + F.coalesce(upper_bound, unbounded) / FAN_OUT
    ).alias("node")
    for entries, max_rows in levels:
        expanded = (
            join_children(expanded, entries, max_rows)
            .groupBy("search", *point_keys)
            .agg(best_child, best_bound)
        )

    expanded = expanded.withColumn("part", root)
    is_within_bound = lower_bound <= F.col("bound")
    for entries, max_rows in levels:
        frontier = expanded.select(
            "search", *point_keys, F.col("part").alias("node"), "bound"
        )
        bounded = (
            join_children(frontier, entries, max_rows)
            .filter(is_within_bound)
            .groupBy("search", *point_keys, "node")
            .agg(best_bound)
            .withColumn("bound", F.min("bound").over(Window.partitionBy("search")))
        )
        max_rows = site_count if "sites" in entries.columns else max_rows
        expanded = join_children(bounded, entries, max_rows).filter(is_within_bound)

    distance = distance_fn(
        *(F.abs(F.col("site")[name] - F.col(name)) for name in COORDINATE_COLUMNS)
    )
    return (
        expanded.withColumn("site", F.explode("sites"))
        .filter(distance <= F.col("bound"))
        .select("search", *point_keys, distance.alias("distance"), "site")
    )


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    group_cols: Sequence[str] = (),
    distance_fn: Callable[[Column, Column], Column] = planar_length,
) -> DataFrame:
    """Return the nearest ``site`` (as a struct) and its ``distance`` for each distinct point.

    Both inputs need ``latitude`` and ``longitude`` columns. A point matches only sites with equal
    ``group_cols`` and is dropped if there are none. Ties go to the site that sorts first by its
    columns in order. ``distance_fn`` maps latitude and longitude differences to a distance, and
    must be non-decreasing in the magnitude of each.
    """
    return (
        _find_candidates(points, sites, 1, group_cols, distance_fn)
        .groupBy("search", *group_cols, *COORDINATE_COLUMNS)
        .agg(F.min(F.struct("distance", "site")).alias("nearest"))
        .select(*group_cols, *COORDINATE_COLUMNS, "nearest.*")
    )


def find_k_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
    distance_fn: Callable[[Column, Column], Column] = planar_length,
) -> DataFrame:
    """Like ``find_nearest_sites``, but return the ``k`` nearest sites with a 1-based ``rank``.

    Sites with identical coordinates are deduplicated to the one that sorts first, so they occupy
    a single rank.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    by_distance = Window.partitionBy("search").orderBy("distance", "site")
    return (
        _find_candidates(points, sites, k, group_cols, distance_fn)
        .withColumn("rank", F.row_number().over(by_distance))
        .filter(F.col("rank") <= k)
        .drop("search")
    )
