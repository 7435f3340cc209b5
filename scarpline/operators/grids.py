"""Neighbourhood kernels and connected-component labelling for grids stored as one row per cell.

Both partition the grid into square tiles, so a task processes at most one tile at a time,
regardless of the size of the grid, a layer or a component.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from scarpline import study
from scarpline.sources.folders import ensure_checkpoint_dir

# Components are merged in blocks whose side length grows by this factor at each level.
BLOCK_GROWTH = 16


def apply_kernel(
    cells: DataFrame,
    value_col: str,
    radius: int,
    kernel: Callable[[np.ndarray], Sequence[np.ndarray]],
    output_cols: Sequence[str],
    position_cols: Sequence[str] = study.PIXEL_KEY,
    layer_cols: Sequence[str] = (),
    is_wanted: Column | bool = True,
    few_cells: DataFrame | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each cell's neighbourhood and append the results as ``output_cols``.

    Cells near a tile border are replicated to adjacent tiles as a halo. This needs one shuffle for
    any neighbourhood size, whereas a self-join would copy each cell once per neighbour.

    The kernel receives a 2D array of ``value_col``, which is cast to double, with NaN for null or
    missing cells. It returns one array of the same shape per output; NaN becomes null. It may read
    up to ``radius`` cells in each direction; if the array ends within that range, so does the grid.
    ``position_cols`` names the row and column indices, which are unique within each layer.

    Only cells that satisfy ``is_wanted`` are returned. If given, ``few_cells`` further restricts
    the output to the cells it lists, and tiles with none of them are pruned before the shuffle.
    The caller must check that ``few_cells`` is small enough to broadcast.
    """
    tile_size = study.TILE_SIDE
    cells = cells.withColumn(value_col, F.col(value_col).cast("double"))
    input_cols = cells.columns

    def run_kernel(tile: pa.Table) -> pa.Table:
        rows, cols = (tile[name].to_numpy() for name in position_cols)
        tile_row = tile["tile_row"][0].as_py()
        tile_col = tile["tile_col"][0].as_py()
        mask = (
            (rows // tile_size == tile_row)
            & (cols // tile_size == tile_col)
            & tile["is_wanted"].to_numpy()
        )
        rows, cols = rows - rows.min(), cols - cols.min()
        matrix = np.full((rows.max() + 1, cols.max() + 1), np.nan)
        matrix[rows, cols] = tile[value_col].to_numpy()
        result = tile.select(input_cols).filter(mask)
        output_indices = (rows[mask], cols[mask])
        for name, band in zip(output_cols, kernel(matrix), strict=True):
            result = result.append_column(
                name, pa.array(band[output_indices], from_pandas=True)
            )
        return result

    tile_rows, tile_cols = (
        F.sequence(
            F.floor((F.col(name) - radius) / tile_size),
            F.floor((F.col(name) + radius) / tile_size),
        )
        for name in position_cols
    )
    schema = StructType(
        [*cells.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    tiled = (
        cells.withColumn("is_wanted", F.lit(is_wanted))
        .withColumn("tile_row", F.explode(tile_rows))
        .withColumn("tile_col", F.explode(tile_cols))
    )
    tile_keys = ["tile_row", "tile_col"]
    if few_cells is not None:
        target_cells = few_cells.select(
            *position_cols, F.lit(True).alias("is_listed")
        ).distinct()
        target_tiles = target_cells.select(
            *(F.floor(F.col(name) / tile_size) for name in position_cols)
        ).toDF(*tile_keys)
        tiled = (
            tiled.join(F.broadcast(target_tiles.distinct()), tile_keys, "left_semi")
            .join(F.broadcast(target_cells), list(position_cols), "left")
            .withColumn("is_wanted", F.col("is_wanted") & F.isnotnull("is_listed"))
        )
    return tiled.groupBy(*layer_cols, *tile_keys).applyInArrow(run_kernel, schema)


def label_components(
    cells: DataFrame,
    links: DataFrame,
    position_cols: Sequence[str],
    layer_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``component`` ID for each layer's connected components, given short-range ``links``.

    Links within a tile are resolved by that tile's task. The remaining links cross tile borders
    and connect whole components; they are resolved in progressively larger blocks of tiles until
    one block spans the grid. The number of levels depends on the grid extent, not on path length,
    and a task processes only the borders inside its block.

    ``links`` holds the ``layer_cols`` and ``position_cols`` of one cell and the ``other_row`` and
    ``other_col`` of another. ``cells`` is scanned twice, so it should be checkpointed.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    row, col = position_cols
    extent = cells.agg(F.min(row), F.max(row), F.min(col), F.max(col)).first()
    min_row, max_row, min_col, max_col = (bound or 0 for bound in extent)
    width = max(max_row - min_row, max_col - min_col) + 1

    cell_id = (F.col(row) - min_row) * width + F.col(col) - min_col
    other_id = (F.col("other_row") - min_row) * width + F.col("other_col") - min_col
    edges = links.select(
        *layer_cols,
        cell_id.alias("here"),
        other_id.alias("there"),
        cell_id.alias("node"),
        other_id.alias("root"),
    )
    roots = _find_roots(edges, layer_cols, width, study.TILE_SIDE)
    return _replace_with_roots(
        cells.withColumn("component", cell_id), "component", roots, layer_cols
    )


def _find_roots(
    edges: DataFrame, layer_cols: Sequence[str], width: int, block_size: int
) -> DataFrame:
    """Map each non-root ``node`` to the ``root`` of its component.

    Each edge connects ``node`` and ``root``; ``here`` and ``there`` are the flattened grid indices
    of its original endpoints.
    """

    def block_id(column: str) -> Column:
        return F.floor(F.col(column) / (width * block_size)) * width + F.floor(
            F.col(column) % width / block_size
        )

    def resolve_block(block_edges: pa.Table) -> pa.Table:
        nodes, roots = _union_find(
            block_edges["node"].to_numpy(), block_edges["root"].to_numpy()
        )
        keys = {
            name: pa.repeat(block_edges[name][0], len(nodes)) for name in layer_cols
        }
        return pa.table({**keys, "node": nodes, "root": roots})

    spans_grid = block_size >= width
    if not spans_grid:
        edges = edges.checkpoint()
    is_internal = block_id("here") == block_id("there")
    internal_edges = edges.where(is_internal).select(
        *layer_cols, "node", "root", block_id("here").alias("block")
    )
    roots = internal_edges.groupBy(*layer_cols, "block").applyInArrow(
        resolve_block, internal_edges.drop("block").schema
    )
    crossing_edges = edges.where(~is_internal)
    if spans_grid or crossing_edges.isEmpty():
        return roots

    roots = roots.checkpoint()
    for endpoint in ("node", "root"):
        crossing_edges = _replace_with_roots(
            crossing_edges, endpoint, roots, layer_cols
        )
    merged_roots = _find_roots(
        crossing_edges, layer_cols, width, block_size * BLOCK_GROWTH
    ).checkpoint()
    return _replace_with_roots(roots, "root", merged_roots, layer_cols).unionByName(
        merged_roots
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, layer_cols: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its root; nodes absent from ``roots`` are unchanged."""
    root_lookup = roots.select(
        *layer_cols, F.col("node").alias(column), F.col("root").alias("next_node")
    )
    return (
        df.join(root_lookup.hint("merge"), [*layer_cols, column], "left")
        .withColumn(column, F.coalesce("next_node", column))
        .select(*df.columns)
    )


def _union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots, where a root is its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]
