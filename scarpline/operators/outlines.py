"""Boundary tracing for connected components on a grid, producing closed rings of vertices.

Each cell side that faces a different component is a directed boundary edge, with its own component
on the left. An edge's successor depends only on the two cells ahead, so one tiled pass finds them
all. Consecutive edges are then merged into rings, tile by tile. Only the corners of a completed
ring are collected in a single task, where they become one row.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarpline.operators.grids import apply_kernel, label_components

# For a cell's south, east, north and west sides, in that order: the (row, column) direction of the
# boundary edge and the cell corner where it ends.
HEADINGS = ((0, 1), (1, 0), (0, -1), (-1, 0))
END_CORNERS = ((0, 1), (1, 1), (1, 0), (0, 0))
SIDES = range(len(HEADINGS))

# Offset added to the side index for each turn.
LEFT, STRAIGHT, RIGHT = 1, 0, -1

# Boundary edges are indexed by their end corner on a grid with twice the rows and columns.
STEP_COLUMNS = ["step_row", "step_col"]


def _boundary_turns(areas: np.ndarray) -> list[np.ndarray]:
    """Return the turn direction at the end of each cell side, or NaN if it is not a boundary.

    Where a component touches itself diagonally, the boundary turns right to follow the same
    exterior region. This ensures that no ring visits a vertex twice.
    """
    padded = np.pad(areas, 1, constant_values=np.nan)

    def is_same_area(offset: np.ndarray) -> np.ndarray:
        return (
            padded[1 + offset[0] :, 1 + offset[1] :][: len(areas), : areas.shape[1]]
            == areas
        )

    turns = []
    for side in SIDES:
        ahead = np.array(HEADINGS[side])
        outward = np.array(HEADINGS[side - 1])
        conditions = [
            is_same_area(outward),
            is_same_area(ahead + outward),
            is_same_area(ahead),
        ]
        turns.append(np.select(conditions, [np.nan, RIGHT, STRAIGHT], LEFT))
    return turns


def _order_ring_corners(corners: pa.Array) -> pa.Array:
    """Sort each ring's corners into traversal order, starting from the smallest (row, col).

    Along any grid line, a ring's sorted corners form consecutive pairs. A corner's successor is
    therefore its partner in the same row or column, depending on the outgoing edge's direction.
    """
    sizes = corners.value_lengths().to_numpy()
    ring_ids = np.repeat(np.arange(len(sizes)), sizes)
    flat_corners = corners.flatten()
    rows, cols, exit_sides = (
        flat_corners.field(name).to_numpy() for name in ("row", "col", "leaving")
    )
    by_row = np.lexsort([cols, rows, ring_ids])
    by_col = np.lexsort([rows, cols, ring_ids])
    partners = np.empty((2, len(flat_corners)), np.int64)
    for axis, order in enumerate([by_row, by_col]):
        partners[axis, order] = order[np.arange(len(flat_corners)) ^ 1]
    successors = np.where(exit_sides % 2, partners[1], partners[0]).tolist()

    offsets = np.append(0, sizes.cumsum())
    traversal = []
    for corner, size in zip(by_row[offsets[:-1]].tolist(), sizes.tolist()):
        for _ in range(size):
            traversal.append(corner)
            corner = successors[corner]
    return pa.ListArray.from_arrays(offsets, flat_corners.take(traversal))


def trace_rings(
    cells: DataFrame, position_cols: Sequence[str], layer_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``corners`` per boundary ring of each ``label_components`` component.

    Each corner has a ``row`` and a ``col``; a cell's south-west corner shares the cell's indices.
    Corners are ordered with the component on the left, starting from the southernmost and then
    westernmost, which is not repeated at the end. The exterior ring of a ``component`` is the one
    with the smallest first corner.
    """
    turn_cols = [f"turn_{side}" for side in SIDES]
    areas = cells.select(*layer_cols, *position_cols, "component")
    side, turn = F.col("side"), F.col("turn")
    edges = (
        apply_kernel(
            areas, "component", 1, _boundary_turns, turn_cols, position_cols, layer_cols
        )
        .select(
            *layer_cols, *position_cols, "component", F.posexplode(F.array(*turn_cols))
        )
        .toDF(*layer_cols, *position_cols, "area", "side", "turn")
        .dropna(subset="turn")
        .withColumns({"area": F.col("area").cast("bigint"), "turn": turn.cast("int")})
        .withColumn("leaving", F.pmod(side + turn, F.lit(len(SIDES))))
    )
    for axis, (index_col, src_col, dst_col) in enumerate(
        zip(position_cols, STEP_COLUMNS, ("other_row", "other_col"))
    ):
        corner_offsets = F.lit([corner[axis] for corner in END_CORNERS])
        ahead = F.lit([HEADINGS[i][axis] for i in SIDES])[side]
        outward = F.lit([HEADINGS[i - 1][axis] for i in SIDES])[side]
        delta = (
            F.when(turn == RIGHT, ahead + outward)
            .when(turn == STRAIGHT, ahead)
            .otherwise(0)
        )
        edges = edges.withColumns(
            {
                src_col: 2 * F.col(index_col) + corner_offsets[side],
                dst_col: 2 * (F.col(index_col) + delta)
                + corner_offsets[F.col("leaving")],
            }
        )
    edges = edges.drop(*position_cols, "side").checkpoint()

    row, col = (F.shiftright(F.col(name) + 1, 1) for name in STEP_COLUMNS)
    corner = F.struct(row.alias("row"), col.alias("col"), "leaving")
    order_udf = F.arrow_udf(
        _order_ring_corners, "array<struct<row: bigint, col: bigint, leaving: int>>"
    )
    return (
        label_components(edges, edges, STEP_COLUMNS, layer_cols)
        .filter(turn != STRAIGHT)
        .groupBy(*layer_cols, "area", "component")
        .agg(F.collect_list(corner).alias("corners"))
        .select(
            *layer_cols,
            F.col("area").alias("component"),
            order_udf("corners").alias("corners"),
        )
    )
