"""Build zonation maps from hazard scores, along with comparison and summary tables.

The input is an external agency's hazard outlooks, delivered as sparse point features in several
layers. A layer's grid is the cross product of its distinct map rows and columns. Cells are
neighbours if they are adjacent on that grid, even when a whole map row between them is missing.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.grids import apply_kernel, label_components
from scarpline.operators.outlines import trace_rings
from scarpline.plans.catalog import clean_events
from scarpline.plans.terrain import sample_at_map_cells, load_slope_pixels
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    next_version_folder,
    new_scratch_path,
)
from scarpline.sources.geojson import write_feature_collections
from scarpline.study import FINE_ZONING, MAP_CELL_KEY, MAP_CELLS_PER_DEGREE

GRID_INDEX = ("row_index", "col_index")

# The Gaussian kernel is truncated at this many standard deviations.
GAUSSIAN_TRUNCATE_SIGMAS = 4.0


# Gridding scores


def flatten_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the downloaded point features into rows and add each one's map cell.

    Missing fields become null; no feature is dropped.
    """
    longitude = F.get("geometry.coordinates", 0)
    latitude = F.get("geometry.coordinates", 1)
    return spark.read.parquet(f"{data_dir}/outlook_cells.parquet").select(
        "feature_id",
        "properties.layer",
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        F.floor(latitude * MAP_CELLS_PER_DEGREE).alias("map_row"),
        F.floor(longitude * MAP_CELLS_PER_DEGREE).alias("map_col"),
        "properties.score",
    )


def densify_grid(cells: DataFrame, layer: str) -> DataFrame:
    """Generate every cell of each layer's grid, with 0-based ``row_index`` and ``col_index``.

    Axis length is bounded by the number of map rows or columns on the globe. Both axes are split
    into tile-sized chunks, and each tile explodes its row and column chunks into cells, so a
    large layer is spread across many tasks.
    """
    axis_window = Window.partitionBy(layer, "axis").orderBy("line")
    axis_chunks = (
        cells.select(layer, F.posexplode(F.array(*MAP_CELL_KEY)).alias("axis", "line"))
        .distinct()
        .repartition(layer)
        .withColumn("index", F.row_number().over(axis_window).cast("bigint") - 1)
        .groupBy(
            layer, "axis", F.floor(F.col("index") / study.TILE_SIDE).alias("stretch")
        )
        .agg(F.collect_list(F.struct("line", "index")).alias("lines"))
    )

    layer_window = Window.partitionBy(layer)
    is_row = F.col("axis") == 0
    chunk_id = F.col("stretch")
    max_row_chunk, max_col_chunk = (
        F.max(F.when(on_axis, chunk_id)).over(layer_window)
        for on_axis in (is_row, ~is_row)
    )
    tile_id = F.when(is_row, F.array(chunk_id, "across")).otherwise(
        F.array("across", chunk_id)
    )
    # Tiles are tiny until exploded, so set the partition count to stop AQE from coalescing them.
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        axis_chunks.withColumn(
            "last_across", F.when(is_row, max_col_chunk).otherwise(max_row_chunk)
        )
        .withColumn("across", F.explode(F.sequence(F.lit(0), "last_across")))
        .withColumn("tile", tile_id)
        .repartition(num_partitions, layer, "tile")
        .groupBy(layer, "tile")
        .agg(
            F.any_value(F.when(is_row, F.col("lines")), True).alias("rows"),
            F.any_value(F.when(~is_row, F.col("lines")), True).alias("cols"),
        )
    )
    return (
        tiles.select(layer, "cols", F.inline("rows").alias("map_row", "row_index"))
        .select(
            layer,
            "map_row",
            "row_index",
            F.inline("cols").alias("map_col", "col_index"),
        )
        .select(layer, *MAP_CELL_KEY, *GRID_INDEX)
    )


def grid_cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the scores per cell on each layer's dense grid; empty cells have a null mean."""
    valid_features = flatten_map_features(spark, data_dir).dropna(
        subset=["layer", *MAP_CELL_KEY]
    )
    cell_means = valid_features.groupBy("layer", *MAP_CELL_KEY).agg(
        F.count("score").alias("samples"), F.avg("score").alias("mean_score")
    )
    grid = densify_grid(valid_features, "layer").join(
        cell_means.hint("merge"), ["layer", *MAP_CELL_KEY], "left"
    )
    return grid.fillna(0, ["samples"])


# Smoothing, masking and classification


def with_gaussian_smoothing(
    grid: DataFrame, layer: str, value_col: str, sigma: float
) -> DataFrame:
    """Add ``smoothed`` to a dense grid: ``value_col`` after a Gaussian filter of ``sigma`` cells.

    The grid is reflected at its edges. Any null within the kernel radius makes the result null.
    """
    radius = int(GAUSSIAN_TRUNCATE_SIGMAS * sigma + 0.5)
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights /= weights.sum()

    def blur_rows(matrix: np.ndarray) -> np.ndarray:
        size = len(matrix)
        wrapped_indices = np.arange(-radius, size + radius) % (2 * size)
        padded = matrix[np.minimum(wrapped_indices, 2 * size - 1 - wrapped_indices)]
        # Weight the differences so a constant layer stays exact, even on a class threshold.
        delta = sum(w * (padded[k : k + size] - matrix) for k, w in enumerate(weights))
        return matrix + delta

    def kernel(matrix: np.ndarray) -> list[np.ndarray]:
        return [blur_rows(blur_rows(matrix).T).T]

    return apply_kernel(
        grid, value_col, radius, kernel, ["smoothed"], GRID_INDEX, [layer]
    )


def gaussian_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each layer so that zones follow the terrain rather than single-cell noise."""
    cell_means = grid_cell_means(spark, data_dir).drop("samples")
    smoothed = with_gaussian_smoothing(
        cell_means, "layer", "mean_score", FINE_ZONING.sigma
    )
    return smoothed.select("layer", *MAP_CELL_KEY, "smoothed")


def with_risk_classes(cells: DataFrame, zoning: study.Zoning) -> DataFrame:
    """Replace ``smoothed`` with a masked ``probability`` and its ``risk_class``.

    The probability is 0 on flat terrain, null on high-alpine terrain (even if flat), and clipped
    to [0, 1] elsewhere. A null ``slope`` or ``elevation`` does not trigger its mask. A value
    exactly on a threshold falls into the higher class.
    """
    smoothed = F.col("smoothed")
    probability = (
        F.when(F.col("elevation") > F.lit(zoning.max_elevation), None)
        .when((F.col("slope") < zoning.min_slope) | (smoothed < 0), 0.0)
        .when(smoothed > 1, 1.0)
        .otherwise(smoothed)
    )
    *lower_classes, highest_class = study.RISK_COLOURS
    risk_class = F.when(F.isnull("probability"), study.MASKED_CLASS)
    for threshold, class_name in zip(zoning.edges, lower_classes, strict=True):
        risk_class = risk_class.when(F.col("probability") < threshold, class_name)
    return (
        cells.withColumn("probability", probability)
        .withColumn("risk_class", risk_class.otherwise(highest_class))
        .drop("smoothed")
    )


def risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zonation maps: smooth scores, mask flat and high-alpine land, and bin into five classes."""
    terrain = sample_at_map_cells(load_slope_pixels(spark, data_dir))
    cells = gaussian_smooth(spark, data_dir).join(
        terrain.hint("merge"), MAP_CELL_KEY, "left"
    )
    return with_risk_classes(cells, FINE_ZONING).select(
        "layer", *MAP_CELL_KEY, "slope", "elevation", "probability", "risk_class"
    )


# Map comparisons and summaries


def risk_class_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk class transition matrix for each pair of maps, over their shared cells.

    Cells with the same classes in all layers are pre-aggregated, so layer pairs are generated
    once per class pattern rather than once per cell.
    """
    pattern_counts = (
        risk_zones(spark, data_dir)
        .groupBy(*MAP_CELL_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("layer", "risk_class"))).alias(
                "pattern"
            )
        )
        .groupBy("pattern")
        .count()
    )
    later_layers = F.slice("pattern", F.col("index") + 2, F.size("pattern"))
    shared_cell_count = F.sum("cells").over(Window.partitionBy("layer_a", "layer_b"))
    return (
        pattern_counts.select("*", F.posexplode("pattern").alias("index", "a"))
        .withColumn("b", F.explode(later_layers))
        .groupBy(
            F.col("a.layer").alias("layer_a"),
            F.col("b.layer").alias("layer_b"),
            F.col("a.risk_class").alias("class_a"),
            F.col("b.risk_class").alias("class_b"),
        )
        .agg(F.sum("count").alias("cells"))
        .withColumn("share", F.col("cells") / shared_cell_count)
    )


def events_by_risk_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk class's share of area and of historical landslides, per map.

    On a useful map, ``frequency_ratio`` (event share / area share) increases with the risk class.
    """
    events_per_cell = (
        clean_events(spark, data_dir)
        .groupBy(
            F.floor(F.col("latitude") * MAP_CELLS_PER_DEGREE).alias("map_row"),
            F.floor(F.col("longitude") * MAP_CELLS_PER_DEGREE).alias("map_col"),
        )
        .count()
    )
    layer_window = Window.partitionBy("layer")
    area_share = F.col("cells") / F.sum("cells").over(layer_window)
    event_share = F.try_divide("events", F.sum("events").over(layer_window))
    return (
        risk_zones(spark, data_dir)
        .join(events_per_cell.hint("merge"), MAP_CELL_KEY, "left")
        .groupBy("layer", "risk_class")
        .agg(
            F.count("*").alias("cells"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("events"),
        )
        .select(
            "layer",
            "risk_class",
            "cells",
            area_share.alias("area_share"),
            "events",
            event_share.alias("event_share"),
            (event_share / area_share).alias("frequency_ratio"),
        )
    )


def _build_adjacency_edges(cells: DataFrame, match_cols: list[str]) -> DataFrame:
    """Build graph edges between cells that share a side and have equal ``match_cols`` values."""
    row, col = F.col("map_row"), F.col("map_col")
    north = F.struct((row + 1).alias("map_row"), col)
    east = F.struct(row, (col + 1).alias("map_col"))
    candidate_edges = cells.select(
        *match_cols,
        row.alias("other_row"),
        col.alias("other_col"),
        F.inline(F.array(north, east)),
    )
    return candidate_edges.join(
        cells.hint("merge"), [*match_cols, *MAP_CELL_KEY], "left_semi"
    )


def high_risk_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each map's connected components of high-risk cells, with their size and extent.

    Uses 4-connectivity (no diagonals). Each patch is identified by its minimum cell key.
    """
    ensure_checkpoint_dir(spark)
    cells = (
        risk_zones(spark, data_dir)
        .filter(F.col("risk_class").isin(*study.HIGH_RISK_CLASSES))
        .select("layer", *MAP_CELL_KEY, "probability")
        .checkpoint()
    )
    return (
        label_components(
            cells, _build_adjacency_edges(cells, ["layer"]), MAP_CELL_KEY, ["layer"]
        )
        .groupBy("layer", "component")
        .agg(
            F.min(F.struct(*MAP_CELL_KEY)).alias("first"),
            F.count("*").alias("cells"),
            F.max("map_row").alias("max_row"),
            F.min("map_col").alias("min_col"),
            F.max("map_col").alias("max_col"),
            F.max("probability").alias("max_probability"),
        )
        .select(
            "layer",
            "first.*",
            "cells",
            "max_row",
            "min_col",
            "max_col",
            "max_probability",
        )
    )


def zone_rings(cells: DataFrame) -> DataFrame:
    """Trace the exterior ring and holes of every zone.

    A zone is a connected component of cells with the same ``layer`` and ``risk_class``, identified
    by its minimum cell key. Each ``ring`` is a closed list of [longitude, latitude] corners, with
    the zone on its left, starting at the southernmost vertex (westernmost on ties). ``ring_no`` is
    0 for the exterior ring, and holes are numbered in order of their first vertex.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.select("layer", *MAP_CELL_KEY, "risk_class").checkpoint()
    edges = _build_adjacency_edges(cells, ["layer", "risk_class"])
    zone_key = ["layer", "component"]
    cells = label_components(cells, edges, MAP_CELL_KEY, ["layer"]).checkpoint()
    zones = cells.groupBy(*zone_key, "risk_class").agg(
        F.min(F.struct(*MAP_CELL_KEY)).alias("first"), F.count("*").alias("cells")
    )

    def to_lon_lat(corner: Column) -> Column:
        return F.array(
            corner["col"] / MAP_CELLS_PER_DEGREE, corner["row"] / MAP_CELLS_PER_DEGREE
        )

    ring = F.transform(F.concat("corners", F.slice("corners", 1, 1)), to_lon_lat)
    ring_no = (
        F.row_number().over(Window.partitionBy(*zone_key).orderBy(F.col("corners")[0]))
        - 1
    )
    return (
        trace_rings(cells, MAP_CELL_KEY, ["layer"])
        .join(zones.hint("merge"), zone_key)
        .withColumns({"ring_no": ring_no, "ring": ring})
        .select("layer", "first.*", "ring_no", "risk_class", "cells", "ring")
    )


def risk_zone_polygons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the zonation maps for GIS tools, with each zone as a polygon including its holes.

    Writes GeoJSON FeatureCollections to ``zone_polygons``, with one Polygon per zone and its
    layer, minimum cell key, risk class and cell count as properties. The same data is written to
    ``zone_rings`` with one row per ring, and returned. Polygons are not simplified or filtered
    by size.
    """
    out_dir = out_dir or new_scratch_path(spark)
    rings_path = next_version_folder(spark, f"{out_dir}/zone_rings")
    zone_rings(risk_zones(spark, data_dir)).write.parquet(rings_path)
    rings = spark.read.parquet(rings_path)

    sorted_rings = F.sort_array(F.collect_list(F.struct("ring_no", "ring")))["ring"]
    geometry = F.struct(
        F.lit("Polygon").alias("type"), sorted_rings.alias("coordinates")
    )
    properties = F.struct("layer", *MAP_CELL_KEY, "risk_class", "cells").alias(
        "properties"
    )
    polygons = rings.groupBy(properties).agg(geometry.alias("geometry"))
    write_feature_collections(
        polygons, next_version_folder(spark, f"{out_dir}/zone_polygons")
    )
    return rings
