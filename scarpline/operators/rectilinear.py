"""Conservative regridding from rectilinear grids, defined only by coordinates, to a regular grid.

Gridded products provide cell centres on axes that may be unevenly spaced and may differ between
files. Cell bounds are inferred as the midpoints between neighbouring centres. A source cell's
overlap with a target cell is the product of one weight per axis, so the weight table has one row
per coordinate rather than per grid point, and applies to every day in a file.

These grids can span a continent, so weights use spherical area. Total volume (depth times area) is
therefore conserved between the two grids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarpline.operators.regridding import CELL_COLUMNS, MIN_WEIGHT, Grid
from scarpline.operators.skew import skew_join, task_count
from scarpline.sources.folders import ensure_checkpoint_dir

COORDINATES = ["lat", "lon"]

# Pre-aggregate before the shuffle only if a target cell spans at least this many readings per axis.
SUMMED_PER_AXIS = 4


def compute_axis_weights(
    readings: DataFrame, source_col: str, target: Grid, default_step: float
) -> DataFrame:
    """Compute the ``share`` of each target ``index`` covered by each source ``centre``, by ``axis``.

    The first and last cells are symmetric about their centres. If an axis has a single centre, its
    cell is ``default_step`` degrees wide. Latitudes are clamped at the poles. A task holds one axis
    at a time.
    """
    centre = F.col("centre")
    is_lat = F.col("axis") == 0
    step = float(target.step)
    axis_window = Window.partitionBy(source_col, "axis").orderBy(centre)
    prev_gap = centre - F.lag(centre).over(axis_window)
    next_gap = F.lead(centre).over(axis_window) - centre
    cell_bounds = (
        readings.select(
            source_col, F.posexplode(F.array(*COORDINATES)).alias("axis", "centre")
        )
        .distinct()
        .withColumn(
            "low", centre - F.coalesce(prev_gap, next_gap, F.lit(default_step)) / 2
        )
        .withColumn(
            "high", centre + F.coalesce(next_gap, prev_gap, F.lit(default_step)) / 2
        )
    )

    def relative_area(start: Column, end: Column) -> Column:
        """Return a value proportional to the area between two parallels or two meridians."""
        south, north = (
            F.greatest(F.lit(-90), F.least(edge, F.lit(90))) for edge in (start, end)
        )
        band_area = F.sin(F.radians(north)) - F.sin(F.radians(south))
        return F.when(is_lat, band_area).otherwise(end - start)

    origin = F.when(is_lat, float(target.origin_latitude)).otherwise(
        float(target.origin_longitude)
    )
    target_indices = F.sequence(
        *(F.floor((F.col(edge) - origin) / step) for edge in ("low", "high"))
    )
    start, end = (origin + (F.col("index") + offset) * step for offset in (0, 1))
    overlap = relative_area(F.greatest("low", start), F.least("high", end))
    return (
        cell_bounds.withColumn("index", F.explode(target_indices))
        .withColumn("share", F.try_divide(overlap, relative_area(start, end)))
        .filter(F.col("share") > MIN_WEIGHT)
        .drop("low", "high")
    )


def area_weighted_sums(
    readings: DataFrame,
    source_col: str,
    value_col: str,
    target: Grid,
    default_step: float,
    layer_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the area-weighted ``total`` and ``coverage`` per layer (e.g. day) and target cell.

    ``readings`` needs ``lat`` and ``lon`` columns, and rows with equal ``source_col`` share a grid.
    It is scanned up to three times, so it should be cheap to compute. Null or NaN values still
    define the axes but add no coverage; rows without a source or coordinate are ignored.
    Overlapping sources are all counted, so coverage may exceed 1. Use ``area_weighted_means`` to
    merge sums from different sources.

    For a much coarser target grid, only partial aggregates are shuffled. Otherwise aggregation
    barely reduces the row count, so the data is first repartitioned according to its size.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    valid_readings = readings.dropna(subset=[source_col, *COORDINATES])
    weights = compute_axis_weights(
        valid_readings, source_col, target, default_step
    ).checkpoint()
    weight_count, centre_count, index_count = weights.agg(
        F.count("*"),
        *(F.count_distinct(source_col, "axis", name) for name in ("centre", "index")),
    ).first()

    overlaps = valid_readings.select(
        source_col, *layer_cols, *COORDINATES, value_col
    ).dropna(subset=value_col)
    for axis, (coordinate, index_col) in enumerate(zip(COORDINATES, CELL_COLUMNS)):
        axis_weights = weights.filter(F.col("axis") == axis).select(
            source_col, "centre", "index", "share"
        )
        axis_weights = axis_weights.toDF(
            source_col, coordinate, index_col, f"{coordinate}_share"
        )
        overlaps = skew_join(
            overlaps, axis_weights, [source_col, coordinate], "inner", weight_count
        )
    if centre_count < SUMMED_PER_AXIS * index_count:
        estimated_rows = valid_readings.count() * (weight_count / centre_count) ** 2
        overlaps = overlaps.repartition(
            task_count(readings.sparkSession, estimated_rows),
            *layer_cols,
            *CELL_COLUMNS,
        )
    weight = F.col("lat_share") * F.col("lon_share")
    return overlaps.groupBy(*layer_cols, *CELL_COLUMNS).agg(
        F.sum(weight * F.col(value_col)).alias("total"), F.sum(weight).alias("coverage")
    )


def area_weighted_means(
    sums: DataFrame, value_col: str, target: Grid, layer_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``area_weighted_sums`` rows into each cell's centre, mean and ``coverage``."""
    centre = target.centre_of(*map(F.col, CELL_COLUMNS))
    return (
        sums.groupBy(*layer_cols, *CELL_COLUMNS)
        .agg(F.sum("total").alias("total"), F.sum("coverage").alias("coverage"))
        .select(*layer_cols, *centre, F.col("total") / F.col("coverage"), "coverage")
        .toDF(*layer_cols, *COORDINATES, value_col, "coverage")
    )
