"""Resample rasters between grids of any step and origin, coarser or finer.

Steps and origins are fractions. Two grids are scaled to a common unit in which all cell edges are
integers, so overlapping cells and their overlap areas are computed without rounding. Each row
derives its overlaps from its own position, so no cell-to-cell join is needed.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scarpline.operators.skew import skew_join, task_count

CELL_COLUMNS = ["cell_row", "cell_col"]

# Maximum denominator when converting a float to the nearest fraction, so that 0.025 becomes 1/40.
MAX_UNITS_PER_DEGREE = 10**8
# Up to this many units per degree, every position on the globe is exact in a double.
MAX_UNITS = 10**13

# Side length, in pixels, of the tiles used to repartition before exploding into finer cells.
PARTITION_TILE_SIZE = 8

# Weights up to this value are ignored as rounding error: the point aligns with the adjacent centre.
MIN_WEIGHT = 1e-9


@dataclass(frozen=True, order=True)
class Grid:
    """A grid of square cells ``step`` degrees wide, with cell (0, 0) north-east of the origin.

    The origin is that cell's south-west corner. Each field accepts a number or a string such as
    ``"1/3600"``.
    """

    step: Fraction
    origin_latitude: Fraction = Fraction(0)
    origin_longitude: Fraction = Fraction(0)

    def __post_init__(self):
        for field in fields(self):
            fraction = Fraction(getattr(self, field.name)).limit_denominator(
                MAX_UNITS_PER_DEGREE
            )
            object.__setattr__(self, field.name, fraction)
        if self.step <= 0:
            raise ValueError("The step of a grid must be more than 0 degrees.")

    @classmethod
    def parse(cls, text: str) -> "Grid":
        """Parse a grid from ``STEP`` or ``STEP,LATITUDE,LONGITUDE``."""
        return cls(*text.split(","))

    @property
    def label(self) -> str:
        """The identifier of this grid in table names."""
        return "_".join(repr(float(value)) for value in astuple(self))

    def position_of(self, latitude: Column, longitude: Column) -> list[Column]:
        """Return a point's offset north and east of the origin, in fractional cells."""
        units = _units_per_degree(self)
        return [
            (degrees * units - axis.origin) / axis.step
            for degrees, axis in zip((latitude, longitude), _axes(self, units))
        ]

    def cell_of(self, latitude: Column, longitude: Column) -> list[Column]:
        """Return the row and column of the cell that contains a point."""
        return [F.floor(offset) for offset in self.position_of(latitude, longitude)]

    def centre_of(self, row: Column, col: Column) -> list[Column]:
        """Return the latitude and longitude of a cell's centre, rounded to the nearest double."""
        units = 2 * _units_per_degree(self)
        return [
            axis.centre(index) / units
            for index, axis in zip((row, col), _axes(self, units))
        ]

    def centred_in(
        self, south: Column, north: Column, west: Column, east: Column
    ) -> list[Column]:
        """Return the first and last row, then column, of cells centred in a box or on its edge."""
        sw_cell = self.cell_of(south, west)
        ne_cell = self.cell_of(north, east)
        bounds = []
        for axis, (low, high) in enumerate([(south, north), (west, east)]):
            bounds.append(
                sw_cell[axis] + (self.centre_of(*sw_cell)[axis] < low).cast("int")
            )
            bounds.append(
                ne_cell[axis] - (self.centre_of(*ne_cell)[axis] > high).cast("int")
            )
        return bounds


class _Axis(NamedTuple):
    """One axis of a grid, in integer units."""

    origin: int
    step: int

    def edge(self, index: Column) -> Column:
        return index.cast("bigint") * self.step + self.origin

    def centre(self, index: Column) -> Column:
        return self.edge(index) + self.step // 2

    def index_at(self, coord: Column) -> Column:
        offset = coord - self.origin
        step = F.lit(self.step)
        return F.call_function("div", offset - F.pmod(offset, step), step)

    def first_centred_from(self, coord: Column) -> Column:
        return self.index_at(coord + (self.step // 2 - 1))


def _units_per_degree(*grids: Grid) -> int:
    units = math.lcm(*(value.denominator for grid in grids for value in astuple(grid)))
    if units > MAX_UNITS:
        raise ValueError(
            "The steps and origins share no usable unit; give them with fewer digits."
        )
    return units


def _axes(grid: Grid, units: int) -> list[_Axis]:
    step, *origins = (int(value * units) for value in astuple(grid))
    return [_Axis(origin, step) for origin in origins]


def _paired_axes(source: Grid, target: Grid) -> list[tuple[_Axis, _Axis]]:
    """Return (source, target) axes for rows, then columns, scaled so centres are integers too."""
    units = 2 * _units_per_degree(source, target)
    return list(zip(_axes(source, units), _axes(target, units)))


def _overlaps(
    raster: DataFrame, index_cols: Sequence[str], source: Grid, target: Grid
) -> tuple[DataFrame, Column, float]:
    """Return one row per overlapping pixel and cell, the overlap area, and the full cell area."""
    overlaps = raster
    if target.step < source.step:
        num_partitions = int(
            raster.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tile_keys = (
            F.floor(F.col(index) / PARTITION_TILE_SIZE) for index in index_cols
        )
        overlaps = overlaps.repartition(num_partitions, *tile_keys)

    area, cell_area = F.lit(1.0), 1.0
    for index, name, (src_axis, dst_axis) in zip(
        index_cols, CELL_COLUMNS, _paired_axes(source, target)
    ):
        start = src_axis.edge(F.col(index))
        end = src_axis.edge(F.col(index) + 1)
        cell_indices = F.sequence(dst_axis.index_at(start), dst_axis.index_at(end - 1))
        overlaps = overlaps.withColumn(name, F.explode(cell_indices))
        cell_start = dst_axis.edge(F.col(name))
        cell_end = dst_axis.edge(F.col(name) + 1)
        area *= F.least(end, cell_end) - F.greatest(start, cell_start)
        cell_area *= dst_axis.step
    return overlaps, area, cell_area


def regrid(
    raster: DataFrame,
    index_cols: Sequence[str],
    value_col: str,
    source: Grid,
    target: Grid,
) -> DataFrame:
    """Resample ``value_col`` to the target grid using the area-weighted mean of the pixels.

    Returns ``cell_row``, ``cell_col``, ``value`` and ``coverage``, the fraction of the cell covered
    by valid pixels. Null and missing pixels are skipped, and cells with no valid pixels are omitted.
    The coverage-weighted mean of the cells equals the mean of the pixels. Areas are planar.

    When downsampling, pixels are aggregated map-side and only the partial sums are shuffled.
    When upsampling, pixels are repartitioned first, since each explodes into many rows, and the
    aggregation's partition count is scaled to those rows. This triggers a count of ``raster``.
    """
    pixels = raster.select(*index_cols, F.col(value_col).cast("double")).toDF(
        "row", "col", "value"
    )
    overlaps, area, cell_area = _overlaps(
        pixels.dropna(), ("row", "col"), source, target
    )
    overlaps = overlaps.select(*CELL_COLUMNS, "value", area.alias("area"))
    if target.step < source.step:
        estimated_rows = raster.count() * (source.step / target.step + 1) ** 2
        overlaps = overlaps.repartition(
            task_count(raster.sparkSession, estimated_rows), *CELL_COLUMNS
        )
    return overlaps.groupBy(*CELL_COLUMNS).agg(
        (F.sum(F.col("area") * F.col("value")) / F.sum("area")).alias("value"),
        (F.sum("area") / cell_area).alias("coverage"),
    )


def regrid_bands(
    raster: DataFrame,
    index_cols: Sequence[str],
    bands: Sequence[str],
    source: Grid,
    target: Grid,
    layer_cols: Sequence[str] = (),
) -> DataFrame:
    """Resample several ``bands`` per layer, such as a scene, in one pass, as in ``regrid``.

    Each band is averaged over its own non-null pixels, and is null in cells that overlap none.
    """
    overlaps, area, _ = _overlaps(
        raster.select(*layer_cols, *index_cols, *bands), index_cols, source, target
    )
    means = (
        (F.sum(area * F.col(band)) / F.sum(F.when(F.isnotnull(band), area))).alias(band)
        for band in bands
    )
    return overlaps.groupBy(*layer_cols, *CELL_COLUMNS).agg(*means)


def regrid_classes(
    raster: DataFrame,
    index_cols: Sequence[str],
    label: Column,
    source: Grid,
    target: Grid,
    layer_cols: Sequence[str] = (),
) -> DataFrame:
    """Resample a categorical raster by area-weighted mode, since classes cannot be averaged.

    For each layer and cell, returns ``commonest`` (the mode, with ties going to the highest label),
    ``share`` (the mode's fraction of the labelled area), ``greatest`` (the highest overlapping
    label) and ``coverage`` (the labelled fraction of the cell). Null labels are skipped.
    """
    pixels = raster.select(*layer_cols, *index_cols, label).toDF(
        *layer_cols, "row", "col", "label"
    )
    pixels = pixels.filter(F.isnotnull("label"))
    overlaps, area, cell_area = _overlaps(pixels, ("row", "col"), source, target)
    label_areas = overlaps.groupBy(*layer_cols, *CELL_COLUMNS, "label").agg(
        F.sum(area).alias("area")
    )
    return label_areas.groupBy(*layer_cols, *CELL_COLUMNS).agg(
        F.max(F.struct("area", "label"))["label"].alias("commonest"),
        (F.max("area") / F.sum("area")).alias("share"),
        F.max("label").alias("greatest"),
        (F.sum("area") / cell_area).alias("coverage"),
    )


def interpolate(
    raster: DataFrame,
    index_cols: Sequence[str],
    value_col: str,
    grid: Grid,
    points: DataFrame,
    point_count: int,
) -> DataFrame:
    """Bilinearly interpolate ``value_col`` at each point from the four surrounding pixel centres.

    ``points`` holds ``point_count`` distinct rows of ``latitude`` and ``longitude``. Weights are
    renormalised to exclude null and missing pixels, so values flatten out near a void or the
    raster's edge. Points with no valid neighbouring pixel are omitted.

    With few enough points to broadcast, the raster is filtered map-side and is never shuffled.
    """
    pixel_key = ["row", "col"]
    corners = points.select("latitude", "longitude")
    weight = F.lit(1.0)
    for name, offset in zip(
        pixel_key, grid.position_of(F.col("latitude"), F.col("longitude"))
    ):
        lower_index = F.floor(offset - 0.5)
        corners = corners.withColumn(
            name, F.explode(F.array(lower_index, lower_index + 1))
        )
        weight *= 1 - F.abs(offset - 0.5 - F.col(name))
    corners = corners.filter(weight > MIN_WEIGHT)

    valid_pixels = (
        raster.select(*index_cols, F.col(value_col).cast("double"))
        .toDF(*pixel_key, "value")
        .dropna()
    )
    required_pixels = corners.select(*pixel_key).distinct()
    max_pixels = 4 * point_count
    valid_pixels = skew_join(
        valid_pixels, required_pixels, pixel_key, "left_semi", max_pixels
    )
    return (
        skew_join(corners, valid_pixels, pixel_key, "inner", max_pixels)
        .groupBy("latitude", "longitude")
        .agg((F.sum(weight * F.col("value")) / F.sum(weight)).alias("value"))
    )


def _centred_cell_ranges(
    index_cols: Sequence[str], source: Grid, target: Grid
) -> list[list[Column]]:
    """Return, per axis, the half-open index range of the target cells centred in a pixel."""
    return [
        [
            dst_axis.first_centred_from(src_axis.edge(F.col(index) + offset))
            for offset in (0, 1)
        ]
        for index, (src_axis, dst_axis) in zip(index_cols, _paired_axes(source, target))
    ]


def contains_cell_centre(
    index_cols: Sequence[str], source: Grid, target: Grid
) -> Column:
    """Return whether a ``source`` pixel contains the centre of any ``target`` cell."""
    has_row, has_col = (
        start < stop for start, stop in _centred_cell_ranges(index_cols, source, target)
    )
    return has_row & has_col


def sample_at_centres(
    raster: DataFrame,
    index_cols: Sequence[str],
    source: Grid,
    target: Grid,
    cell_cols: Sequence[str],
) -> DataFrame:
    """Resample by nearest neighbour, taking the pixel under the centre of each ``target`` cell.

    ``cell_cols`` replace ``index_cols`` in the output. Values are not averaged, so this suits bands
    such as aspect, and there is no shuffle. A centre on the edge between two pixels takes the
    northern or eastern one.
    """
    value_cols = [name for name in raster.columns if name not in index_cols]
    sampled = raster.filter(contains_cell_centre(index_cols, source, target))
    for name, (start, stop) in zip(
        cell_cols, _centred_cell_ranges(index_cols, source, target)
    ):
        is_single_cell = target.step >= source.step
        index = start if is_single_cell else F.explode(F.sequence(start, stop - 1))
        sampled = sampled.withColumn(name, index)
    return sampled.select(*cell_cols, *value_cols)
