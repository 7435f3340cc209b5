"""Stage three, part two: build susceptibility maps, overlays and images from the random forest."""

import logging
import math
import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import replace
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.ordering import add_row_numbers
from scarpline.operators.regridding import Grid
from scarpline.operators.skew import skew_join
from scarpline.plans.catalog import find_peak_slide_day
from scarpline.plans.districts import (
    district_rings,
    label_points,
    outer_rings,
    region_districts,
    ring_edges,
)
from scarpline.plans.features import build_feature_table
from scarpline.plans.forest import (
    Forest,
    ForestSettings,
    fit_forest,
    meanwhile,
    repartition_evenly,
    train_and_evaluate,
    with_scores,
)
from scarpline.plans.rainfall import (
    RainGrid,
    load_rain_grid,
    storm_scenarios,
    with_rain_features_for_day,
)
from scarpline.plans.safe_points import build_training_points
from scarpline.plans.terrain import (
    PIXEL_GRID,
    sample_at_map_cells,
    build_map_grid,
    hillshade,
    make_map_grid,
    cell_size_metres,
    compute_hillshade,
    step_to_stride,
    compute_study_bounds,
    terrain_grid,
)
from scarpline.plans.training_data import training_matrix
from scarpline.plans.zonation import (
    GRID_INDEX,
    densify_grid,
    risk_zones,
    with_risk_classes,
    with_gaussian_smoothing,
)
from scarpline.sources.csv_files import read_csv_columns
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    list_committed_folders,
    get_latest_folder,
    glob_paths,
    next_version_folder,
    write_marker,
    new_scratch_path,
    resolve_task_file_system,
)
from scarpline.study import COARSE_ZONING, FINE_ZONING, MAP_CELL_KEY

log = logging.getLogger(__name__)

MAP_SCHEMA = """
    scenario string, map_row bigint, map_col bigint, slope double, elevation double,
    raw_probability double, probability double, risk_class string"""

MAP_STEP = FINE_ZONING.stride / study.PIXELS_PER_DEGREE

STORM_SCHEMA = "name string, rainfall double, rainfall_3d_cum double"

# Each cell is shuffled once per batch of storms, then exploded to one row per storm in the batch.
STORMS_PER_BATCH = 64

CHANNELS = ("red", "green", "blue")

# Outlines are dark grey and slightly transparent.
OUTLINE_GREY, OUTLINE_OPACITY = 0x22, 0.8


# Scoring the terrain grid


def scenario_array(scenarios: Sequence[study.Scenario] = study.SCENARIOS) -> Column:
    """Return the scenarios as an array of (``scenario``, ``rainfall``, ``rainfall_3d_cum``)."""
    entries = [
        F.struct(
            F.lit(scenario.name).alias("scenario"),
            F.lit(float(scenario.rainfall)).alias("rainfall"),
            F.lit(float(scenario.rainfall_3d_cum)).alias("rainfall_3d_cum"),
        )
        for scenario in scenarios
    ]
    return F.array(*entries).cast(
        "array<struct<scenario: string, rainfall: double, rainfall_3d_cum: double>>"
    )


def cross_join_scenarios(
    grid: DataFrame, scenarios: Sequence[study.Scenario] = study.SCENARIOS
) -> DataFrame:
    """Return one row per terrain grid cell and ``scenario``, with all ten model features."""
    return (
        grid.select("*", F.inline(scenario_array(scenarios)))
        .withColumn("rain_slope_danger", F.col("rainfall_3d_cum") * F.col("slope"))
        .select("scenario", *MAP_CELL_KEY, *study.MODEL_FEATURES)
    )


def cross_join_storms(cells: DataFrame, storms: DataFrame) -> DataFrame:
    """Cross join ``cells`` with a ``storms`` table of any size.

    Storms get row numbers, and each cell is exploded over those numbers, which serve as the join
    key. Work is partitioned by cell and storm batch, so it scales with map size and storm count.
    """
    storms = add_row_numbers(storms, ["scenario"], "storm_no")
    num_storms = storms.count()
    num_batches = math.ceil(num_storms / STORMS_PER_BATCH)
    batch_starts = F.sequence(
        F.lit(0), F.lit(max(num_storms - 1, 0)).cast("bigint"), F.lit(STORMS_PER_BATCH)
    )
    batched = cells.withColumn("storm_no", F.explode(batch_starts))
    if num_batches > 1:
        batched = batched.repartition(
            int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    batch_end = F.least(F.col("storm_no") + STORMS_PER_BATCH, F.lit(num_storms)) - 1
    exploded = batched.withColumn(
        "storm_no", F.explode(F.sequence("storm_no", batch_end))
    )
    return skew_join(exploded, storms, ["storm_no"], "inner", num_storms).drop(
        "storm_no"
    )


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features for every map cell and rainfall scenario."""
    return cross_join_scenarios(terrain_grid(spark, data_dir))


def scenario_probabilities(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict the probability for every map cell and scenario, before smoothing and masking."""
    forest = fit_forest(training_matrix(spark, data_dir), "plot_id", settings)
    cells = cross_join_scenarios(repartition_evenly(terrain_grid(spark, data_dir)))
    scored = with_scores(cells, forest, is_spread=True)
    return scored.select(
        "scenario", *MAP_CELL_KEY, F.col("probability").alias("raw_probability")
    )


def storm_day_probabilities(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    cache_dir: str | None = None,
) -> DataFrame:
    """Score every map cell with its observed rainfall on the catalog's peak landslide day.

    The peak day has the most landslides, with ties broken by earliest date. The result is empty
    if the catalog has no landslides.
    """

    def train_forest() -> Forest:
        forest = fit_forest(training_matrix(spark, data_dir), "plot_id", settings)
        log.info("Scoring with %d trees in %d groves.", forest.size, len(forest.groves))
        return forest

    def load_peak_day_rain() -> tuple[Column, RainGrid]:
        day = F.lit(find_peak_slide_day(spark, data_dir)).cast("date")
        first_day = F.date_sub(day, study.ANTECEDENT_DAYS)
        years = spark.range(1).select(F.year(first_day), F.year(day)).first()
        return day, load_rain_grid(spark, data_dir, cache_dir, tuple(years))

    with meanwhile(spark, train_forest) as forest_future, meanwhile(
        spark, load_peak_day_rain
    ) as rain_future:
        cells = terrain_grid(spark, data_dir)
        storm_day, rain = rain_future.result()
        cells_with_rain = with_rain_features_for_day(
            cells.filter(storm_day.isNotNull()), rain, storm_day
        )
    features = cells_with_rain.withColumn(
        "rain_slope_danger", F.col("rainfall_3d_cum") * F.col("slope")
    )
    # Cells with similar slope and rainfall within a factor of two visit only a few of a tree's
    # nodes, so range partition them to be scored in the same task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rain_buckets = (F.floor(F.log2(F.col(name) + 1)) for name in study.RAIN_FEATURES)
    partitioned = features.repartitionByRange(
        num_partitions, *rain_buckets, "slope", *MAP_CELL_KEY
    )
    return with_scores(partitioned, forest_future.result(), is_spread=True).select(
        *MAP_CELL_KEY, storm_day.alias("storm_day"), *study.RAIN_FEATURES, "probability"
    )


# Susceptibility maps


def build_scenario_zones(
    grid: DataFrame,
    forest: Forest,
    zoning: study.Zoning,
    scenarios: Sequence[study.Scenario] | DataFrame = study.SCENARIOS,
) -> DataFrame:
    """Score a terrain grid under every scenario, then smooth, mask and classify the scores.

    ``scenarios`` is a short list, or a DataFrame with ``scenario`` and the two rainfall features.
    If the grid has a ``sheet`` column, each sheet is processed as a separate map.
    """
    sheet_cols = ["sheet"] if "sheet" in grid.columns else []
    # All scenarios of a sheet share the same axes, so densify each sheet only once.
    layer = F.col("sheet") if sheet_cols else F.lit(0)
    land = grid.withColumns({"layer": layer, "is_land": F.lit(True)})
    cells = densify_grid(land, "layer").join(
        land.hint("merge"), ["layer", *MAP_CELL_KEY], "left"
    )
    # Repartition before exploding by scenario, so each cell is shuffled only once.
    cells = repartition_evenly(cells)
    if isinstance(scenarios, DataFrame):
        cells = cross_join_storms(cells, scenarios)
    else:
        cells = cells.select("*", F.inline(scenario_array(scenarios)))
    cells = cells.withColumn(
        "rain_slope_danger", F.col("rainfall_3d_cum") * F.col("slope")
    )
    scored = with_scores(cells, forest, is_spread=True).select(
        F.struct(*sheet_cols, "scenario").alias("layer"),
        *(*MAP_CELL_KEY, *GRID_INDEX, "is_land", "slope", "elevation"),
        F.col("probability").alias("raw_probability"),
    )
    smoothed = (
        with_gaussian_smoothing(scored, "layer", "raw_probability", zoning.sigma)
        .filter(F.col("is_land"))
        .select(
            "layer.*",
            *MAP_CELL_KEY,
            "slope",
            "elevation",
            "raw_probability",
            "smoothed",
        )
    )
    return with_risk_classes(smoothed, zoning)


def add_district_overlays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    districts_geojson: str | None = None,
    pixel_grid: Grid = PIXEL_GRID,
) -> None:
    """Write district outlines and labels. They are cosmetic, so failures only log a warning."""
    try:
        folder = next_version_folder(spark, f"{out_dir}/district_outlines")
        district_rings(spark, data_dir, districts_geojson).write.parquet(folder)
        bounds = compute_study_bounds(
            spark.read.parquet(f"{data_dir}/dem_pixels.parquet"), pixel_grid=pixel_grid
        )
        labels = label_points(spark.read.parquet(folder), bounds)
        labels.write.parquet(next_version_folder(spark, f"{out_dir}/district_labels"))
    except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
        log.warning(
            "The maps come without districts, which could not be read: %s", error
        )


def train_or_load_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    staged: bool,
    settings: ForestSettings,
) -> Forest:
    """Train a forest on the field plots or, if ``staged``, load the latest one from ``out_dir``."""
    if staged:
        return Forest(spark.read.parquet(get_latest_folder(spark, f"{out_dir}/forest")))
    return fit_forest(training_matrix(spark, data_dir), "plot_id", settings)


def scenario_risk_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    staged: bool = False,
    settings: ForestSettings = ForestSettings(),
    scenarios: Sequence[study.Scenario] | DataFrame = study.SCENARIOS,
    zoning: study.Zoning = FINE_ZONING,
    districts_geojson: str | None = None,
) -> DataFrame:
    """Write a susceptibility map per rainfall scenario, with hillshade and district overlays.

    The forest is trained on the field plots or, if ``staged``, loaded from ``out_dir``.
    ``risk_maps`` is partitioned by scenario and includes a ``map_step`` column. Districts are
    read from the FeatureCollections at ``districts_geojson`` if given, otherwise from ``data_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    forest = train_or_load_forest(spark, data_dir, out_dir, staged, settings)
    grid = build_map_grid(spark, data_dir, out_dir, zoning.stride)
    grid_spec = make_map_grid(zoning.stride)

    maps = build_scenario_zones(grid, forest, zoning, scenarios)
    folder = next_version_folder(spark, f"{out_dir}/risk_maps")
    maps_with_step = maps.withColumn("map_step", F.lit(float(grid_spec.step)))
    maps_with_step.write.partitionBy("scenario").parquet(folder)

    hillshade_df = compute_hillshade(grid, MAP_CELL_KEY, cell_size_metres(grid_spec))
    hillshade_df.write.parquet(next_version_folder(spark, f"{out_dir}/map_hillshade"))
    add_district_overlays(spark, data_dir, out_dir, districts_geojson)
    return spark.read.schema(maps.schema).parquet(folder).select(*maps.columns)


def storm_risk_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    storms_csv: str | None = None,
    map_step: float = MAP_STEP,
    staged: bool = False,
    settings: ForestSettings = ForestSettings(),
    districts_geojson: str | None = None,
) -> DataFrame:
    """Write a susceptibility map per user-supplied storm, at a resolution of ``map_step`` degrees.

    ``storms_csv`` has a header, the columns ``name``, ``rainfall`` and ``rainfall_3d_cum``, and
    any number of rows. If it is omitted, each year's wettest day in the rainfall archive is mapped
    and keyed by ``year``. The step need not be a whole number of pixels. The output tables match
    those of ``scenario_risk_maps``, so they can be rendered the same way.
    """
    ensure_checkpoint_dir(spark)
    if storms_csv:
        storms = read_csv_columns(spark, storms_csv, STORM_SCHEMA)
    else:
        storms = storm_scenarios(spark, data_dir).select("year", *study.RAIN_FEATURES)
    key_field = storms.schema[0]
    scenario = F.col(key_field.name).cast("string").alias("scenario")
    storms = storms.select(scenario, *study.RAIN_FEATURES).checkpoint()
    num_storms = storms.count()
    if storms.dropna().select("scenario").distinct().count() < num_storms:
        raise ValueError(
            "Every storm needs a name of its own and both rainfall values."
        )

    zoning = replace(FINE_ZONING, stride=step_to_stride(map_step))
    maps = scenario_risk_maps(
        spark, data_dir, out_dir, staged, settings, storms, zoning, districts_geojson
    )
    return skew_join(maps, storms, ["scenario"], "inner", num_storms).select(
        F.col("scenario").cast(key_field.dataType).alias(key_field.name),
        *(*MAP_CELL_KEY, *study.RAIN_FEATURES, "slope", "elevation"),
        *("raw_probability", "probability", "risk_class"),
    )


def scenario_risk_maps_coarse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    districts_geojson: str | None = None,
) -> DataFrame:
    """Write overview maps: larger cells, wide smoothing, equal-interval classes, no alpine mask.

    The forest is trained without the rain-slope interaction feature. ``coarse_risk_maps`` is
    partitioned by scenario. Its key columns are named ``grid_row`` and ``grid_col`` to prevent
    accidental joins with regular map cells.
    """
    out_dir = out_dir or new_scratch_path(spark)
    matrix = training_matrix(spark, data_dir, study.MEASURED_FEATURES)
    forest = fit_forest(matrix, "plot_id", settings)
    grid = build_map_grid(spark, data_dir, out_dir, COARSE_ZONING.stride)

    maps = (
        build_scenario_zones(grid, forest, COARSE_ZONING)
        .drop("elevation")
        .withColumnsRenamed({"map_row": "grid_row", "map_col": "grid_col"})
    )
    folder = next_version_folder(spark, f"{out_dir}/coarse_risk_maps")
    maps.write.partitionBy("scenario").parquet(folder)
    add_district_overlays(spark, data_dir, out_dir, districts_geojson)
    return spark.read.schema(maps.schema).parquet(folder).select(*maps.columns)


def catalog_to_risk_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
    settings: ForestSettings = ForestSettings(),
    infer_dates: bool = False,
    cube_dir: str | None = None,
    districts_geojson: str | None = None,
) -> DataFrame:
    """Run all three stages, from the raw catalog, rasters and rainfall to the scenario maps.

    Each stage reads the previous stage's output table. Stages with committed output in ``out_dir``
    are skipped, so an interrupted run resumes and produces the same maps. Changed inputs or
    settings therefore require a new ``out_dir``. If the training data lacks either label, no model
    can be trained and the result is empty.

    The catalog can be supplied as CSV, the rainfall as NetCDF cubes and the districts as GeoJSON.
    """
    out_dir = out_dir or new_scratch_path(spark)

    if list_committed_folders(spark, f"{out_dir}/training_points"):
        log.info("Going on from the stored training_points.")
    else:
        points = build_training_points(
            spark, data_dir, out_dir, csv_path, infer_dates=infer_dates
        )
        if points.isEmpty():
            return spark.createDataFrame([], MAP_SCHEMA)

    if list_committed_folders(spark, f"{out_dir}/feature_table"):
        log.info("Going on from the stored feature_table.")
    else:
        build_feature_table(spark, data_dir, out_dir, staged=True, cube_dir=cube_dir)
    training_df = spark.read.parquet(
        get_latest_folder(spark, f"{out_dir}/feature_table")
    )
    if training_df.select("label").distinct().count() < 2:
        log.error("The training table lacks slides or safe points; no maps were made.")
        return spark.createDataFrame([], MAP_SCHEMA)

    if list_committed_folders(spark, f"{out_dir}/model_metrics"):
        log.info("Going on from the stored forest.")
    else:
        train_and_evaluate(spark, data_dir, out_dir, staged=True, settings=settings)
    return scenario_risk_maps(
        spark, data_dir, out_dir, staged=True, districts_geojson=districts_geojson
    )


# Colours and images


def with_colours(zones: DataFrame, hillshade_df: DataFrame) -> DataFrame:
    """Compute ``red``, ``green`` and ``blue`` (0-255) by blending class colour over ``shade``.

    Cells without a hillshade value get a white background, and the masked class is transparent.
    """
    grey = F.coalesce("shade", F.lit(1.0)) * 255.0
    classes = F.lit(list(study.RISK_COLOURS))
    colours = [
        bytes.fromhex(hex_code.removeprefix("#"))
        for hex_code in study.RISK_COLOURS.values()
    ]
    channels = []
    for channel, levels in zip(CHANNELS, zip(*colours)):
        level = F.try_element_at(
            F.map_from_arrays(classes, F.lit(list(levels))), "risk_class"
        )
        blended = level * study.RISK_OPACITY + grey * (1.0 - study.RISK_OPACITY)
        channels.append(F.coalesce(blended, grey).alias(channel))
    shaded = zones.join(hillshade_df.hint("merge"), MAP_CELL_KEY, "left")
    return shaded.select("layer", *MAP_CELL_KEY, "risk_class", *channels)


def shaded_risk_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Blend each hazard outlook's risk zone colours over the hillshade, ready for rendering.

    ``shaded_maps`` is partitioned by layer.
    """
    coloured = with_colours(
        risk_zones(spark, data_dir), sample_at_map_cells(hillshade(spark, data_dir))
    )
    folder = next_version_folder(
        spark, f"{out_dir or new_scratch_path(spark)}/shaded_maps"
    )
    # Not every string round-trips through a partition path, so partition by a copy of the layer.
    coloured.withColumn("map", F.col("layer")).write.partitionBy("map").parquet(folder)
    return spark.read.schema(coloured.schema).parquet(folder).drop("map")


def rasterize_outlines(rings: DataFrame, cells: Grid = make_map_grid()) -> DataFrame:
    """Return the distinct map cells that trace the rings as continuous lines."""
    x1, y1, x2, y2 = map(F.col, ("x1", "y1", "x2", "y2"))
    num_steps = (
        F.ceil(F.greatest(F.abs(x2 - x1), F.abs(y2 - y1)) * float(1 / cells.step)) + 1
    )
    fraction = F.col("step") / num_steps
    return (
        ring_edges(rings)
        .withColumn("step", F.explode(F.sequence(F.lit(0), num_steps)))
        .select(*cells.cell_of(y1 + (y2 - y1) * fraction, x1 + (x2 - x1) * fraction))
        .toDF(*MAP_CELL_KEY)
        .distinct()
    )


def _encode_png(pixels: np.ndarray) -> bytes:
    """Encode a (height, width, 4) array of RGBA bytes as a PNG image."""

    def pack_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return struct.pack(
            f">I4s{len(data)}sI",
            len(data),
            chunk_type,
            data,
            zlib.crc32(chunk_type + data),
        )

    height, width, _ = pixels.shape
    bit_depth, rgba_colour_type = 8, 6
    header = struct.pack(">2I5B", width, height, bit_depth, rgba_colour_type, 0, 0, 0)
    # Each scanline starts with a filter type byte; 0 means no filter.
    scanlines = np.pad(pixels.reshape(height, -1), [(0, 0), (1, 0)])
    body = pack_chunk(b"IDAT", zlib.compress(scanlines.tobytes()))
    return (
        b"\x89PNG\r\n\x1a\n"
        + pack_chunk(b"IHDR", header)
        + body
        + pack_chunk(b"IEND", b"")
    )


def render_tiles(coloured: DataFrame) -> DataFrame:
    """Render a ``png`` per ``layer``, ``tile_row`` and ``tile_col``, with its count of ``cells``.

    Each cell is one pixel, north is up, and pixels without a cell are transparent. Tile (0, 0) has
    map cell (0, 0) in its south-west corner.
    """
    tile_size = study.TILE_SIDE

    def render_tile(tile: pa.Table) -> pa.Table:
        rows, cols = (tile[key].to_numpy() % tile_size for key in MAP_CELL_KEY)
        rgba = [*(tile[name].to_numpy() for name in CHANNELS), np.full(len(tile), 255)]
        pixels = np.zeros((tile_size, tile_size, 4), np.uint8)
        pixels[tile_size - 1 - rows, cols] = np.rint(np.column_stack(rgba))
        group_keys = {
            name: tile[name][:1] for name in ("layer", "tile_row", "tile_col")
        }
        return pa.table(
            {**group_keys, "cells": [len(tile)], "png": [_encode_png(pixels)]}
        )

    return (
        coloured.select("layer", *MAP_CELL_KEY, *CHANNELS)
        .withColumn("tile_row", F.floor(F.col("map_row") / tile_size))
        .withColumn("tile_col", F.floor(F.col("map_col") / tile_size))
        .groupBy("layer", "tile_row", "tile_col")
        .applyInArrow(
            render_tile,
            "layer string, tile_row bigint, tile_col bigint, cells bigint, png binary",
        )
    )


def risk_map_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    staged: bool = False,
    districts_geojson: str | None = None,
) -> DataFrame:
    """Render zonation maps as PNG tiles, layering hillshade, risk classes and district outlines.

    Uses the hazard outlook maps or, if ``staged``, the scenario or storm maps in ``out_dir`` at
    their stored resolution. Tiles are written to the ``map_tiles`` table and as individual files
    in ``map_images``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    grid_spec = make_map_grid()
    if staged:
        # An explicit schema stops partition type inference from casting numeric storm names.
        reader = spark.read.schema(f"{MAP_SCHEMA}, map_step double")
        zones = reader.parquet(get_latest_folder(spark, f"{out_dir}/risk_maps"))
        zones = zones.withColumnRenamed("scenario", "layer")
        hillshade_df = spark.read.parquet(
            get_latest_folder(spark, f"{out_dir}/map_hillshade")
        )
        grid_spec = Grid(zones.limit(1).agg(F.max("map_step")).first()[0] or MAP_STEP)
    else:
        zones = risk_zones(spark, data_dir)
        hillshade_df = sample_at_map_cells(hillshade(spark, data_dir))
    coloured = with_colours(zones, hillshade_df)

    if districts_geojson or glob_paths(spark, f"{data_dir}/districts.parquet"):
        districts = region_districts(spark, data_dir, districts_geojson)
        rings = outer_rings(districts.select("outline", "geometry").distinct())
        outline_cells = rasterize_outlines(rings, grid_spec).withColumn(
            "is_line", F.lit(True)
        )
        alpha = F.when(F.col("is_line"), OUTLINE_OPACITY).otherwise(0.0)
        coloured = coloured.join(
            outline_cells.hint("merge"), MAP_CELL_KEY, "left"
        ).withColumns(
            {
                name: F.col(name) * (1 - alpha) + alpha * OUTLINE_GREY
                for name in CHANNELS
            }
        )

    tiles_folder = next_version_folder(spark, f"{out_dir}/map_tiles")
    render_tiles(coloured).write.parquet(tiles_folder)
    tiles = spark.read.parquet(tiles_folder)
    # Executors need a fully qualified path, including the URI scheme.
    images_folder = next_version_folder(
        spark, f"{glob_paths(spark, out_dir)[0]}/map_images"
    )

    def save_images(partition: Iterator[Row]) -> None:
        file_system, root = resolve_task_file_system(images_folder)
        file_system.create_dir(root)
        for tile in partition:
            file_name = (
                f"{quote(tile.layer, safe='')}_{tile.tile_row}_{tile.tile_col}.png"
            )
            with file_system.open_output_stream(f"{root}/{file_name}") as stream:
                stream.write(tile.png)

    tiles.foreachPartition(save_images)
    write_marker(spark, f"{images_folder}/_SUCCESS")
    log.info("The images are in %s.", images_folder)
    return tiles.drop("png")
