"""Polygon rasterisation with area-based fractional cell coverage rather than a cell-centre test.

Uses a scanline algorithm. Scanning a grid row eastward, each edge enters or exits the polygon.
Edges are split at the grid lines, and each segment contributes the signed area to its east: a
trapezoid in its own cell and its full height in all later cells. A cumulative sum along the row
gives the coverage.

No point-in-polygon tests are needed. Only boundary cells are shuffled, a task holds one grid row
of a shape at a time, and interior cells are generated after the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarpline.operators.regridding import CELL_COLUMNS, Grid

# Coverage below this threshold is rounding error left where entering and exiting edges cancel.
MIN_COVERAGE = 1e-9


def _polygon_edges(polygons: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Return non-horizontal edges in grid units, with ``sign`` 1 on entry and -1 on exit."""

    def to_grid_coords(vertex: Column) -> Column:
        y, x = grid.position_of(F.get(vertex, 1), F.get(vertex, 0))
        return F.struct(x.alias("x"), y.alias("y"))

    def make_edge(a: Column, b: Column) -> Column:
        return F.struct(
            a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2")
        )

    next_vertices = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    shoelace_sum = F.aggregate(
        "edges", F.lit(0.0), lambda acc, e: acc + (e.x1 + e.x2) * (e.y2 - e.y1)
    )
    orientation = F.signum(shoelace_sum) * F.when(F.col("hole_no") > 0, -1).otherwise(1)
    return (
        polygons.select(*keys, F.posexplode("rings").alias("hole_no", "ring"))
        .withColumn("ring", F.transform("ring", to_grid_coords))
        .withColumn("edges", F.zip_with("ring", next_vertices, make_edge))
        .select(*keys, F.inline(F.array(F.struct(orientation.alias("sign"), "edges"))))
        .select(*keys, "sign", F.inline("edges"))
        .filter(F.col("y1") != F.col("y2"))
        .withColumn("sign", F.col("sign") * F.signum(F.col("y1") - F.col("y2")))
    )


def _pieces(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split edges into per-cell segments and compute their signed coverage contributions.

    ``inside`` applies to the segment's own cell and ``onward`` to every cell east of it.
    """
    x1, y1, x2, y2, row, col = map(F.col, ("x1", "y1", "x2", "y2", *CELL_COLUMNS))
    south, north = F.least(y1, y2), F.greatest(y1, y2)
    y_min = F.greatest(south, row)
    y_max = F.least(north, row + 1)
    x_endpoints = [x1 + (y - y1) * (x2 - x1) / (y2 - y1) for y in (y_min, y_max)]
    row_indices = F.sequence(F.floor(south), F.ceil(north) - 1)
    row_segments = edges.withColumn("cell_row", F.explode(row_indices)).select(
        *keys,
        "cell_row",
        (F.col("sign") * (y_max - y_min)).alias("height"),
        F.least(*x_endpoints).alias("west"),
        F.greatest(*x_endpoints).alias("east"),
    )

    west, east = F.col("west"), F.col("east")
    left = F.greatest(west, col)
    right = F.least(east, col + 1)
    height = F.col("height") * F.coalesce(
        F.try_divide(right - left, east - west), F.lit(1.0)
    )
    col_indices = F.sequence(F.floor(west), F.floor(east))
    return row_segments.withColumn("cell_col", F.explode(col_indices)).select(
        *keys,
        *CELL_COLUMNS,
        (height * (col + 1 - (left + right) / 2)).alias("inside"),
        height.alias("onward"),
    )


def rasterise_polygons(
    polygons: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Return one row per shape and overlapping cell, with the cell's fractional ``coverage``.

    Each row of ``polygons`` has ``rings`` of [longitude, latitude]: the exterior ring followed by
    its holes, in either winding order. Rows with equal ``keys`` are parts of one shape. Areas are
    planar and exact for valid shapes; the coverage of overlapping parts is summed and capped at 1.
    """
    num_partitions = int(polygons.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_window = Window.partitionBy(*keys, "cell_row").orderBy("border_col")
    border_col = F.col("border_col")
    running_coverage = F.col("beyond")
    # Fix the partition count so AQE does not coalesce: the data is small only until the explode.
    border_cells = (
        _pieces(_polygon_edges(polygons, keys, grid), keys)
        .repartition(num_partitions, *keys, "cell_row")
        .groupBy(*keys, "cell_row", F.col("cell_col").alias("border_col"))
        .agg(F.sum("inside").alias("inside"), F.sum("onward").alias("onward"))
        .withColumn("beyond", F.sum("onward").over(row_window))
        .withColumn("next_col", F.lead("border_col").over(row_window))
    )
    last_col = F.coalesce(
        F.when(running_coverage > MIN_COVERAGE, F.col("next_col") - 1), border_col
    )
    border_coverage = running_coverage - F.col("onward") + F.col("inside")
    coverage = F.when(F.col("cell_col") == border_col, border_coverage).otherwise(
        running_coverage
    )
    return (
        border_cells.withColumn("cell_col", F.explode(F.sequence(border_col, last_col)))
        .filter(coverage > MIN_COVERAGE)
        .select(*keys, *CELL_COLUMNS, F.least(coverage, F.lit(1.0)).alias("coverage"))
    )
