"""Susceptibility map sheets for user-defined bounding boxes, at any resolution.

A sheet is the block of map cells whose centres lie in a box. Each sheet is processed independently:
nulls are imputed with its own medians and smoothing stops at its edges, so boxes do not affect each
other. Boxes that cover the same cells share one sheet, which is computed once.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.ordering import group_medians, add_row_numbers
from scarpline.operators.regridding import Grid, sample_at_centres, contains_cell_centre
from scarpline.operators.skew import skew_join
from scarpline.plans.districts import district_rings
from scarpline.plans.forest import ForestSettings
from scarpline.plans.maps import (
    add_district_overlays,
    train_or_load_forest,
    build_scenario_zones,
)
from scarpline.plans.terrain import (
    PIXEL_GRID,
    TERRAIN_TABLES,
    BoundingBox,
    cell_size_metres,
    compute_hillshade_by_sheet,
    compute_study_bounds,
    terrain_bands,
)
from scarpline.sources.csv_files import read_csv_columns
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    compute_fingerprint,
    list_committed_folders,
    get_latest_folder,
    next_version_folder,
    new_scratch_path,
)
from scarpline.study import MAP_CELL_KEY, PIXEL_KEY, TERRAIN_BANDS

log = logging.getLogger(__name__)

BOX_SCHEMA = "name string, south double, north double, west double, east double"
BOX_COLUMNS = list(BoundingBox._fields)
BLOCK_COLUMNS = ["first_row", "last_row", "first_col", "last_col"]

# Side length, in cells, of the tiles used as the join key between cells and sheets.
JOIN_TILE_SIZE = 16

# This grid differs from that of the scenario maps, so rename its keys to prevent accidental joins.
GRID_COLUMN_NAMES = {"map_row": "grid_row", "map_col": "grid_col"}


def ring_bounding_boxes(rings: DataFrame) -> DataFrame:
    """Return the bounding box of each district ring."""
    latitudes = F.transform("ring", lambda vertex: F.get(vertex, 1))
    longitudes = F.transform("ring", lambda vertex: F.get(vertex, 0))
    bounds = [
        func(coords)
        for coords in (latitudes, longitudes)
        for func in (F.array_min, F.array_max)
    ]
    return rings.select("district_id", "ring_no", *bounds).toDF(
        "district_id", "ring_no", *BOX_COLUMNS
    )


def with_blocks(
    boxes: DataFrame, map_grid: Grid, study_bounds: BoundingBox | None
) -> DataFrame:
    """Add ``BLOCK_COLUMNS``, the range of cells centred in each box, clipped to ``study_bounds``.

    Boxes that contain no cells are dropped.
    """
    south, north, west, east = map(
        F.lit, study_bounds or BoundingBox(0.0, 0.0, 0.0, 0.0)
    )
    clipped = (
        F.greatest("south", south),
        F.least("north", north),
        F.greatest("west", west),
        F.least("east", east),
    )
    first_row, last_row, first_col, last_col = map(F.col, BLOCK_COLUMNS)
    blocks = boxes.dropna(subset=BOX_COLUMNS).withColumns(
        dict(zip(BLOCK_COLUMNS, map_grid.centred_in(*clipped)))
    )
    return blocks.filter((first_row <= last_row) & (first_col <= last_col))


def _join_wide_table(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, lookup_rows: int
) -> DataFrame:
    """Run ``skew_join`` with the lookup sized as rows times columns.

    Width matters here because the driver holds several such wide tables at once.
    """
    return skew_join(df, lookup, keys, how, lookup_rows * len(lookup.columns))


def join_to_sheets(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return one row per cell and ``sheet`` that contains it, using an equi-join on tiles."""
    tile_key = ["square_row", "square_col"]
    sheet_tiles, is_inside = sheets, F.lit(True)
    for name, index, (first, last) in zip(
        tile_key, MAP_CELL_KEY, (BLOCK_COLUMNS[:2], BLOCK_COLUMNS[2:])
    ):
        tile_range = (F.floor(F.col(bound) / JOIN_TILE_SIZE) for bound in (first, last))
        sheet_tiles = sheet_tiles.withColumn(name, F.explode(F.sequence(*tile_range)))
        cells = cells.withColumn(name, F.floor(F.col(index) / JOIN_TILE_SIZE))
        is_inside &= F.col(index).between(F.col(first), F.col(last))
    candidates = _join_wide_table(
        cells, sheet_tiles, tile_key, "inner", sheet_tiles.count()
    )
    return candidates.filter(is_inside).drop(*tile_key, *BLOCK_COLUMNS)


def impute_sheet_medians(
    cells: DataFrame, bands: Sequence[str], sheet_count: int
) -> DataFrame:
    """Impute nulls in each band with its exact per-sheet median. ``cells`` is read twice."""
    medians = group_medians(cells, "sheet", bands, sheet_count)
    medians = medians.select("sheet", F.struct(*bands).alias("median"))
    imputed_cols = {band: F.coalesce(band, f"median.{band}") for band in bands}
    joined = skew_join(
        cells, medians, ["sheet"], "left", sheet_count * (1 + len(bands))
    )
    return joined.withColumns(imputed_cols).drop("median")


def box_risk_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boxes_csv: str | None = None,
    map_step: float = 0.025,
    pixel_grid: Grid = PIXEL_GRID,
    staged: bool = False,
    settings: ForestSettings = ForestSettings(),
    districts_geojson: str | None = None,
) -> DataFrame:
    """Write a susceptibility sheet for each box and rainfall scenario, at any ``map_step``.

    ``boxes_csv`` has a header and the columns ``name``, ``south``, ``north``, ``west`` and
    ``east``. If omitted, the bounding box of each district ring is used. Each cell takes the bands
    of the pixel under its centre, from a raster with the step and origin of ``pixel_grid``.

    The ``box_risk_maps`` table is partitioned by scenario, and each row includes its box and step.
    ``box_hillshade`` and the district overlays are written alongside it. The sheet terrain is
    cached on disk and reused only for the same boxes, grid settings and terrain tables.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or new_scratch_path(spark)
    map_grid = Grid(map_step)
    if boxes_csv:
        boxes = read_csv_columns(spark, boxes_csv, BOX_SCHEMA)
        if boxes.dropna().select("name").distinct().count() < boxes.count():
            raise ValueError("Every box needs a name of its own and all four edges.")
    else:
        boxes = ring_bounding_boxes(district_rings(spark, data_dir, districts_geojson))
    id_cols = [name for name in boxes.columns if name not in BOX_COLUMNS]

    study_bounds = compute_study_bounds(
        spark.read.parquet(f"{data_dir}/dem_pixels.parquet"), pixel_grid=pixel_grid
    )
    boxes = with_blocks(boxes.checkpoint(), map_grid, study_bounds)
    sheets = add_row_numbers(
        boxes.select(*BLOCK_COLUMNS).distinct(), BLOCK_COLUMNS, "sheet"
    )
    sheet_count = sheets.count()
    boxes = (
        _join_wide_table(boxes, sheets, BLOCK_COLUMNS, "inner", sheet_count)
        .drop(*BLOCK_COLUMNS)
        .checkpoint()
    )
    box_hash = F.xxhash64(F.sum(F.xxhash64(*BOX_COLUMNS).cast("decimal(38, 0)")))
    box_count, box_fingerprint = boxes.agg(
        F.count("*"), F.lower(F.hex(box_hash))
    ).first()

    input_fingerprint = compute_fingerprint(
        spark, [f"{data_dir}/{name}.parquet" for name in TERRAIN_TABLES]
    )
    terrain_path = f"{out_dir}/box_grid_{map_grid.label}_on_{pixel_grid.label}_{box_fingerprint}_{input_fingerprint}"
    if list_committed_folders(spark, terrain_path):
        log.info("Reusing the terrain of %d sheets.", sheet_count)
    else:
        pixel_filter = contains_cell_centre(PIXEL_KEY, pixel_grid, map_grid)
        bands = terrain_bands(
            spark, data_dir, pixel_filter, pixel_metres=cell_size_metres(pixel_grid)
        )
        # Checkpoint because skew_join scans its left side twice when the lookup is not broadcast.
        centres = sample_at_centres(
            bands, PIXEL_KEY, pixel_grid, map_grid, MAP_CELL_KEY
        ).checkpoint()
        sheet_cells = join_to_sheets(centres, sheets)
        imputed = impute_sheet_medians(
            sheet_cells.checkpoint(), TERRAIN_BANDS, sheet_count
        )
        imputed.write.parquet(next_version_folder(spark, terrain_path))
        log.info("Built the terrain of %d sheets for %d boxes.", sheet_count, box_count)
    terrain = spark.read.parquet(get_latest_folder(spark, terrain_path))

    def join_to_boxes(df: DataFrame) -> DataFrame:
        joined = _join_wide_table(df, boxes, ["sheet"], "inner", box_count).drop(
            "sheet"
        )
        return joined.withColumnsRenamed(GRID_COLUMN_NAMES).withColumn(
            "map_step", F.lit(float(map_grid.step))
        )

    forest = train_or_load_forest(spark, data_dir, out_dir, staged, settings)
    maps = join_to_boxes(
        build_scenario_zones(terrain, forest, study.FINE_ZONING).checkpoint()
    )
    for broadcast_trees in forest.groves.values():
        broadcast_trees.destroy()
    maps_path = next_version_folder(spark, f"{out_dir}/box_risk_maps")
    maps.write.partitionBy("scenario").parquet(maps_path)

    hillshade = join_to_boxes(
        compute_hillshade_by_sheet(
            terrain, MAP_CELL_KEY, cell_size_metres(map_grid), sheet_count
        ).checkpoint()
    )
    hillshade.write.parquet(next_version_folder(spark, f"{out_dir}/box_hillshade"))
    add_district_overlays(spark, data_dir, out_dir, districts_geojson, pixel_grid)
    saved_maps = spark.read.schema(maps.schema).parquet(maps_path)
    return saved_maps.select(
        *(*id_cols, "scenario", *GRID_COLUMN_NAMES.values(), "slope", "elevation"),
        *("raw_probability", "probability", "risk_class"),
    )
