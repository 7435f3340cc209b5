"""Derive the seven terrain bands from the elevation raster, flow raster and satellite scenes.

Slope, aspect, curvature and topographic position index (TPI) are computed from each pixel's
neighbourhood in a single tiled pass over the DEM. A measure that requires a missing or nodata
neighbour is null, so edge pixels have no slope or curvature. The wetness index also uses the
coarser flow raster, and NDVI comes from a multi-year median composite of clear scenes.
"""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.grids import apply_kernel
from scarpline.operators.ordering import SKETCH_ACCURACY, exact_medians
from scarpline.operators.regridding import Grid, sample_at_centres, contains_cell_centre
from scarpline.operators.skew import estimate_size_and_skew, skew_join, task_count
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    compute_fingerprint,
    list_committed_folders,
    get_latest_folder,
    next_version_folder,
    new_scratch_path,
)
from scarpline.study import MAP_CELL_KEY, PIXEL_KEY, PIXELS_PER_DEGREE, TERRAIN_BANDS

log = logging.getLogger(__name__)

TERRAIN_TABLES = ("dem_pixels", "flow_cells", "scenes", "scene_pixels")
FLOW_CELL = ["flow_row", "flow_col"]
PIXEL_GRID = Grid(Fraction(1, PIXELS_PER_DEGREE))
FLOW_GRID = Grid(PIXEL_GRID.step * study.PIXELS_PER_FLOW_CELL)
ADJACENT_COLUMNS = ("east", "west", "north", "south")
RELIEF_COLUMNS = (*ADJACENT_COLUMNS, "curvature", "pixels", "circle_sum")

# Lower bound on tan(slope), which keeps the wetness index finite on flat terrain.
MIN_SLOPE_TANGENT = 0.001

# Hillshade light source angles in degrees, and the vertical exaggeration factor.
LIGHT_AZIMUTH = 315.0
LIGHT_ALTITUDE = 45.0
EXAGGERATION = 1.5
# Illumination with a range below this is treated as uniform and is not min-max scaled.
MIN_CONTRAST = 1e-6

# Linear scaling from stored satellite readings to surface reflectance.
REFLECTANCE_SCALE = 0.0000275
REFLECTANCE_OFFSET = -0.2
# A pixel has one reading per scene, so up to this many scenes its readings fit in an array.
LISTED_SCENES = 100_000


# Kernels: each takes an elevation tile (NaN for nodata) and returns arrays of the same shape.


def _get_adjacent_elevations(heights: np.ndarray) -> list[np.ndarray]:
    """Return the elevations of each pixel's east, west, north and south neighbours."""
    padded = np.pad(heights, 1, constant_values=np.nan)
    return [padded[1:-1, 2:], padded[1:-1, :-2], padded[2:, 1:-1], padded[:-2, 1:-1]]


def _laplacian(heights: np.ndarray) -> list[np.ndarray]:
    """Return the sum of the eight neighbouring elevations minus eight times the centre value."""
    padded = np.pad(heights, 1, constant_values=np.nan)
    column_sums = padded[:-2] + padded[1:-1] + padded[2:]
    return [
        column_sums[:, :-2] + column_sums[:, 1:-1] + column_sums[:, 2:] - 9 * heights
    ]


def _compute_focal_totals(
    heights: np.ndarray, radius: int = study.TPI_RADIUS_PIXELS
) -> list[np.ndarray]:
    """Count and sum the non-NaN elevations in a circular window, using row-wise prefix sums."""
    n_rows, n_cols = heights.shape
    terms = np.stack([~np.isnan(heights), np.nan_to_num(heights)])
    prefix_sums = np.pad(
        terms, [(0, 0), (radius, radius), (radius + 1, radius)]
    ).cumsum(axis=2)
    totals = np.zeros_like(terms)
    for row_offset in range(-radius, radius + 1):
        half_chord = math.isqrt(radius**2 - row_offset**2)
        shifted = prefix_sums[:, radius + row_offset :][:, :n_rows]
        totals += shifted[:, :, radius + 1 + half_chord :][:, :, :n_cols]
        totals -= shifted[:, :, radius - half_chord :][:, :, :n_cols]
    return list(totals)


def _compute_relief_inputs(heights: np.ndarray) -> list[np.ndarray]:
    """Compute all neighbourhood inputs for the relief bands, in ``RELIEF_COLUMNS`` order."""
    return (
        _get_adjacent_elevations(heights)
        + _laplacian(heights)
        + _compute_focal_totals(heights)
    )


# Relief


def _slope_and_aspect(
    pixel_metres: Column | float = study.PIXEL_METRES,
) -> dict[str, Column]:
    """Build slope and aspect expressions, in degrees, from the ``ADJACENT_COLUMNS`` elevations.

    Aspect is the downhill bearing, measured clockwise from north, and is 0 on flat terrain.
    """
    distance = F.when(F.isnotnull("elevation"), 2 * pixel_metres)
    dz_dx = (F.col("east") - F.col("west")) / distance
    dz_dy = (F.col("north") - F.col("south")) / distance
    aspect = (F.degrees(F.atan2(dz_dx, dz_dy)) + 180.0) % 360.0
    return {
        "slope": F.degrees(F.atan(F.sqrt(dz_dx * dz_dx + dz_dy * dz_dy))),
        "aspect": F.when((dz_dx == 0) & (dz_dy == 0), 0.0).otherwise(aspect),
    }


def load_slope_pixels(
    spark: SparkSession, data_dir: str, few_pixels: DataFrame | None = None
) -> DataFrame:
    """Return ``elevation``, ``slope`` and ``aspect`` for all pixels, or only for ``few_pixels``.

    The caller must check that ``few_pixels`` is small enough to broadcast.
    """
    dem = spark.read.parquet(f"{data_dir}/dem_pixels.parquet")
    neighbours = apply_kernel(
        dem,
        "elevation",
        1,
        _get_adjacent_elevations,
        ADJACENT_COLUMNS,
        few_cells=few_pixels,
    )
    return neighbours.withColumns(_slope_and_aspect()).select(
        *PIXEL_KEY, "elevation", "slope", "aspect"
    )


def slope_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's slope and aspect in degrees."""
    return load_slope_pixels(spark, data_dir).drop("elevation")


def terrain_curvature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's curvature in metres: positive if concave, negative if convex, 0 if planar."""
    dem = spark.read.parquet(f"{data_dir}/dem_pixels.parquet")
    return apply_kernel(dem, "elevation", 1, _laplacian, ["curvature"]).select(
        *PIXEL_KEY, "curvature"
    )


def topographic_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's TPI: its elevation minus the mean non-null elevation in a circular window."""
    dem = spark.read.parquet(f"{data_dir}/dem_pixels.parquet")
    output_cols = ["pixels", "circle_sum"]
    focal_totals = apply_kernel(
        dem, "elevation", study.TPI_RADIUS_PIXELS, _compute_focal_totals, output_cols
    )
    mean_elevation = F.try_divide("circle_sum", "pixels")
    return focal_totals.select(
        *PIXEL_KEY,
        F.col("pixels").cast("int"),
        mean_elevation.alias("mean_elevation"),
        (F.col("elevation") - mean_elevation).alias("tpi"),
    )


def _flow_cell_columns() -> dict[str, Column]:
    """Build the join key that maps a pixel to its cell in the coarser flow raster."""
    return {
        "flow_row": F.floor(F.col("pixel_row") / study.PIXELS_PER_FLOW_CELL),
        "flow_col": F.floor(F.col("pixel_col") / study.PIXELS_PER_FLOW_CELL),
    }


def topographic_wetness_index() -> Column:
    """Return ln(``flow_accum`` / tan(``slope``)), or null unless flow accumulation is positive."""
    flow = F.col("flow_accum")
    tangent = F.greatest(F.tan(F.radians("slope")), F.lit(MIN_SLOPE_TANGENT))
    return F.when(F.isnotnull("slope") & (flow > 0), F.log(flow / tangent))


def wetness_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's topographic wetness index, which rises with flow and falls with slope."""
    flow_cells = spark.read.parquet(f"{data_dir}/flow_cells.parquet")
    return (
        load_slope_pixels(spark, data_dir)
        .withColumns(_flow_cell_columns())
        .join(flow_cells.hint("merge"), FLOW_CELL, "left")
        .select(*PIXEL_KEY, "flow_accum", topographic_wetness_index().alias("twi"))
    )


def _compute_illumination(
    heights: DataFrame,
    position: Sequence[str],
    spacing: float,
    layer: Sequence[str] = (),
) -> DataFrame:
    """Compute ``light``, the cosine of the angle between each cell's surface normal and the sun.

    Cells are ``spacing`` metres apart. A cell with only one neighbour on an axis falls back to a
    one-sided difference for its gradient.
    """
    ensure_checkpoint_dir(heights.sparkSession)
    centre = F.col("elevation")
    east, west, north, south = map(F.col, ADJACENT_COLUMNS)
    dz_dx = (
        F.coalesce((east - west) / 2, east - centre, centre - west)
        / spacing
        * EXAGGERATION
    )
    dz_dy = (
        F.coalesce((north - south) / 2, north - centre, centre - south)
        / spacing
        * EXAGGERATION
    )
    azimuth = math.radians(LIGHT_AZIMUTH)
    altitude = math.radians(LIGHT_ALTITUDE)
    gradient_to_sun = dz_dx * math.sin(azimuth) + dz_dy * math.cos(azimuth)
    dot_product = math.sin(altitude) - gradient_to_sun * math.cos(altitude)
    cosine = dot_product / F.sqrt(dz_dx * dz_dx + dz_dy * dz_dy + 1.0)
    heights = heights.select(*layer, *position, "elevation")
    return (
        apply_kernel(
            heights,
            "elevation",
            1,
            _get_adjacent_elevations,
            ADJACENT_COLUMNS,
            position,
            layer,
        )
        .select(*layer, *position, F.when(centre.isNotNull(), cosine).alias("light"))
        .checkpoint()
    )


def _normalize_illumination(min_light: Column, max_light: Column) -> Column:
    light = F.col("light")
    contrast = max_light - min_light
    normalized = F.when(contrast > MIN_CONTRAST, (light - min_light) / contrast)
    return normalized.when(light < 0, 0.0).when(light > 1, 1.0).otherwise(light)


def compute_hillshade(
    heights: DataFrame, position: Sequence[str], spacing: float
) -> DataFrame:
    """Compute each cell's ``light`` and min-max scale it over the grid to a ``shade`` in [0, 1]."""
    illumination = _compute_illumination(heights, position, spacing)
    bounds = illumination.agg(F.min("light"), F.max("light")).first()
    return illumination.withColumn(
        "shade",
        _normalize_illumination(*(F.lit(bound).cast("double") for bound in bounds)),
    )


def compute_hillshade_by_sheet(
    heights: DataFrame, position: Sequence[str], spacing: float, sheet_count: int
) -> DataFrame:
    """Compute the hillshade as in ``compute_hillshade``, independently for each ``sheet``."""
    illumination = _compute_illumination(heights, position, spacing, ["sheet"])
    bounds = illumination.groupBy("sheet").agg(
        F.min("light").alias("low"), F.max("light").alias("high")
    )
    joined = skew_join(illumination, bounds, ["sheet"], "inner", sheet_count)
    return joined.select(
        *illumination.columns,
        _normalize_illumination(F.col("low"), F.col("high")).alias("shade"),
    )


def hillshade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DEM hillshade, lit from the north-west, for use as a basemap."""
    dem = spark.read.parquet(f"{data_dir}/dem_pixels.parquet")
    return compute_hillshade(dem, PIXEL_KEY, study.PIXEL_METRES)


# Vegetation


def is_clear_scene() -> Column:
    """Return a predicate for low-cloud scenes acquired in the composite period (end exclusive)."""
    start, end = (
        F.lit(day.isoformat()).cast("timestamp_ntz") for day in study.SCENE_PERIOD
    )
    acquired_at = F.col("acquired_at")
    return (
        (acquired_at >= start)
        & (acquired_at < end)
        & (F.col("cloud_cover") < study.MAX_CLOUD_PERCENT)
    )


def scene_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenes that pass the date and cloud filter, with their pixel counts."""
    scenes = spark.read.parquet(f"{data_dir}/scenes.parquet").filter(is_clear_scene())
    scene_pixels = spark.read.parquet(f"{data_dir}/scene_pixels.parquet")
    scene_ids = scenes.select("scene_id")
    pixel_counts = (
        skew_join(scene_pixels, scene_ids, ["scene_id"], "left_semi", scene_ids.count())
        .select(
            "scene_id",
            *PIXEL_KEY,
            (F.isnotnull("sr_b4") & F.isnotnull("sr_b5")).alias("complete"),
        )
        .distinct()
        .groupBy("scene_id")
        .agg(
            F.count("*").alias("pixels"),
            F.count_if("complete").alias("complete_pixels"),
        )
    )
    return (
        scenes.select("scene_id", "acquired_at", "cloud_cover")
        .join(pixel_counts.hint("merge"), "scene_id", "left")
        .fillna(0, ["pixels", "complete_pixels"])
    )


def build_pixel_composite(scene_pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Aggregate clear scenes per pixel: ``observations``, exact medians, reflectance and ``ndvi``.

    Duplicate readings count once. A pixel typically has on the order of a hundred readings, so
    they are collected into an array in a single shuffle. If skew could make an array too large,
    the 16-bit readings are deduplicated first and the medians are computed from value counts.
    """
    scene_ids = scenes.filter(is_clear_scene()).select("scene_id")
    scene_count = scene_ids.count()
    readings = skew_join(
        scene_pixels, scene_ids, ["scene_id"], "left_semi", scene_count
    )

    def array_median(sorted_col: str) -> Column:
        lower = F.get(sorted_col, F.shiftright(F.size(sorted_col) - 1, 1))
        upper = F.get(sorted_col, F.shiftright(F.size(sorted_col), 1))
        return lower / 2 + upper / 2

    if scene_count <= LISTED_SCENES:
        reading_count = scene_pixels.count()
        is_skewed = False
    else:
        reading_count, is_skewed = estimate_size_and_skew(scene_pixels, PIXEL_KEY)
    if not is_skewed:
        # Repartition first: partial aggregation into arrays would not reduce the shuffle size,
        # and would force each scan task to sort its entire input.
        medians = (
            readings.repartition(
                task_count(readings.sparkSession, reading_count), *PIXEL_KEY
            )
            .groupBy(*PIXEL_KEY)
            .agg(F.collect_set(F.struct("scene_id", "sr_b4", "sr_b5")).alias("seen"))
            .select(
                *PIXEL_KEY,
                F.size("seen").cast("bigint").alias("observations"),
                F.sort_array(F.array_compact("seen.sr_b4")).alias("sr_b4"),
                F.sort_array(F.array_compact("seen.sr_b5")).alias("sr_b5"),
            )
            .withColumns(
                {"median_b4": array_median("sr_b4"), "median_b5": array_median("sr_b5")}
            )
            .drop("sr_b4", "sr_b5")
        )
    else:
        medians = (
            readings.distinct()
            .groupBy(*PIXEL_KEY)
            .agg(
                F.count("*").alias("observations"),
                F.median("sr_b4").alias("median_b4"),
                F.median("sr_b5").alias("median_b5"),
            )
        )

    red = F.col("median_b4") * REFLECTANCE_SCALE + REFLECTANCE_OFFSET
    nir = F.col("median_b5") * REFLECTANCE_SCALE + REFLECTANCE_OFFSET
    return medians.withColumns(
        {"red": red, "nir": nir, "ndvi": F.try_divide(nir - red, nir + red)}
    )


def median_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pixel's median red and near-infrared readings over years of clear scenes."""
    scenes = spark.read.parquet(f"{data_dir}/scenes.parquet")
    scene_pixels = spark.read.parquet(f"{data_dir}/scene_pixels.parquet")
    composite = build_pixel_composite(scene_pixels, scenes)
    return composite.select(*PIXEL_KEY, "observations", "median_b4", "median_b5")


def vegetation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reflectance and NDVI per observed pixel; bare ground is more prone to landslides."""
    scenes = spark.read.parquet(f"{data_dir}/scenes.parquet")
    scene_pixels = spark.read.parquet(f"{data_dir}/scene_pixels.parquet")
    return build_pixel_composite(scene_pixels, scenes).select(
        *PIXEL_KEY, "red", "nir", "ndvi"
    )


# All seven bands


def compute_relief_bands(
    dem: DataFrame,
    is_wanted: Column | bool = True,
    few_pixels: DataFrame | None = None,
    pixel_metres: float = study.PIXEL_METRES,
) -> DataFrame:
    """Compute the five bands that depend only on the DEM, in a single pass over its tiles."""
    radius = study.TPI_RADIUS_PIXELS
    relief_inputs = apply_kernel(
        dem,
        "elevation",
        radius,
        _compute_relief_inputs,
        RELIEF_COLUMNS,
        is_wanted=is_wanted,
        few_cells=few_pixels,
    )
    tpi = F.col("elevation") - F.try_divide("circle_sum", "pixels")
    bands = relief_inputs.withColumns({**_slope_and_aspect(pixel_metres), "tpi": tpi})
    return bands.select(*PIXEL_KEY, "elevation", "slope", "aspect", "curvature", "tpi")


def terrain_bands(
    spark: SparkSession,
    data_dir: str,
    is_wanted: Column | bool = True,
    few_pixels: DataFrame | None = None,
    pixel_metres: float = study.PIXEL_METRES,
) -> DataFrame:
    """Build the seven-band terrain raster. Pixels with null bands are kept and not imputed.

    The output can be restricted with ``is_wanted``, a predicate on pixel position, or with
    ``few_pixels``, which the caller must check is small enough to broadcast. Neighbourhood
    calculations still use every pixel, but excluded pixels are dropped from the kernel output
    and filtered out before the composite is built.
    """
    dem = spark.read.parquet(f"{data_dir}/dem_pixels.parquet")
    flow_cells = spark.read.parquet(f"{data_dir}/flow_cells.parquet")
    scenes = spark.read.parquet(f"{data_dir}/scenes.parquet")
    scene_pixels = spark.read.parquet(f"{data_dir}/scene_pixels.parquet").filter(
        F.lit(is_wanted)
    )
    if few_pixels is not None:
        scene_pixels = scene_pixels.join(
            F.broadcast(few_pixels), PIXEL_KEY, "left_semi"
        )
    return (
        compute_relief_bands(dem, is_wanted, few_pixels, pixel_metres)
        .withColumns(_flow_cell_columns())
        .join(flow_cells.hint("merge"), FLOW_CELL, "left")
        .withColumn("twi", topographic_wetness_index())
        .join(
            build_pixel_composite(scene_pixels, scenes).hint("merge"), PIXEL_KEY, "left"
        )
        .select(*PIXEL_KEY, *TERRAIN_BANDS)
    )


def with_pixel_index(points: DataFrame) -> DataFrame:
    """Add the row and column of the pixel that contains each point."""
    pixel_index = PIXEL_GRID.cell_of(F.col("latitude"), F.col("longitude"))
    return points.withColumns(dict(zip(PIXEL_KEY, pixel_index)))


def with_terrain(spark: SparkSession, data_dir: str, points: DataFrame) -> DataFrame:
    """Add each point's pixel index and terrain bands; bands are null if the pixel is missing.

    If the points are small enough to broadcast, bands are computed only for their pixels and the
    points are not shuffled.
    """
    indexed_points = with_pixel_index(points)
    point_count = points.count()
    few_pixels = (
        indexed_points.select(*PIXEL_KEY)
        if point_count <= study.BROADCAST_ROWS
        else None
    )
    bands = terrain_bands(spark, data_dir, few_pixels=few_pixels)
    return skew_join(indexed_points, bands, PIXEL_KEY, "left", point_count)


def sample_terrain_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the seven bands at each survey point and flag whether all of them are non-null."""
    points = spark.read.parquet(f"{data_dir}/survey_points.parquet")
    sampled = with_terrain(
        spark, data_dir, points.select("point_id", "latitude", "longitude")
    )
    is_complete = F.forall(F.array(*TERRAIN_BANDS), F.isnotnull)
    return sampled.select(
        "point_id", *PIXEL_KEY, *TERRAIN_BANDS, is_complete.alias("complete")
    )


def band_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's null and non-null counts and approximate median in a single pass."""
    summaries = [
        F.struct(
            F.lit(band).alias("band"),
            F.count(band).alias("present"),
            F.count_if(F.isnull(band)).alias("missing"),
            F.percentile_approx(band, 0.5, SKETCH_ACCURACY).alias("median"),
        )
        for band in TERRAIN_BANDS
    ]
    band_stats = terrain_bands(spark, data_dir).agg(
        F.array(*summaries).alias("summaries")
    )
    return band_stats.select(F.inline("summaries"))


# Map grid


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box."""

    south: float
    north: float
    west: float
    east: float


def compute_study_bounds(
    dem: DataFrame, margin_pixels: int = 0, pixel_grid: Grid = PIXEL_GRID
) -> BoundingBox | None:
    """Return the DEM's bounding box, inset by ``margin_pixels``, or None if the DEM is empty."""
    axis_bounds = [
        (F.min(index) + margin_pixels, F.max(index) + 1 - margin_pixels)
        for index in PIXEL_KEY
    ]
    edges = dem.agg(*axis_bounds[0], *axis_bounds[1]).first()
    if edges[0] is None:
        return None
    origins = 2 * [pixel_grid.origin_latitude] + 2 * [pixel_grid.origin_longitude]
    return BoundingBox(
        *(
            float(origin + edge * pixel_grid.step)
            for origin, edge in zip(origins, edges)
        )
    )


def cell_size_metres(grid: Grid) -> float:
    """Return the grid's cell size in metres."""
    return float(grid.step * Fraction(study.KM_PER_DEGREE * 1000))


def step_to_stride(map_step: float) -> Fraction:
    """Convert a map cell size in degrees to a possibly fractional stride in pixels."""
    return Grid(map_step).step / PIXEL_GRID.step


def make_map_grid(stride: Fraction | int = study.FINE_ZONING.stride) -> Grid:
    """Create a grid of map cells that are ``stride`` pixels wide."""
    return Grid(PIXEL_GRID.step * stride)


def sample_at_map_cells(
    raster: DataFrame, stride: Fraction | int = study.FINE_ZONING.stride
) -> DataFrame:
    """Sample the raster at the centres of map cells ``stride`` pixels wide, keyed by map cell."""
    return sample_at_centres(
        raster, PIXEL_KEY, PIXEL_GRID, make_map_grid(stride), MAP_CELL_KEY
    )


def terrain_grid(
    spark: SparkSession,
    data_dir: str,
    stride: Fraction | int = study.FINE_ZONING.stride,
) -> DataFrame:
    """Sample the bands at each map cell's centre, imputing nulls with the band's exact median.

    Bands are computed at the raster's native resolution before sampling, so the features used
    for scoring match those used in training.
    """
    ensure_checkpoint_dir(spark)
    grid = make_map_grid(stride)
    bands = terrain_bands(
        spark, data_dir, contains_cell_centre(PIXEL_KEY, PIXEL_GRID, grid)
    )
    cells = sample_at_map_cells(bands, stride).checkpoint()
    latitude, longitude = grid.centre_of(*map(F.col, MAP_CELL_KEY))
    return cells.fillna(exact_medians(cells, TERRAIN_BANDS)).select(
        *MAP_CELL_KEY,
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        *TERRAIN_BANDS,
    )


def coarse_terrain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the terrain grid for overview maps, with 1/16 as many cells as the fine grid."""
    grid = terrain_grid(spark, data_dir, study.COARSE_ZONING.stride)
    return grid.withColumnsRenamed({"map_row": "grid_row", "map_col": "grid_col"})


def build_map_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stride: Fraction | int = study.FINE_ZONING.stride,
) -> DataFrame:
    """Build the terrain grid used for map scoring, or reuse the copy cached in ``out_dir``.

    The cache is keyed by cell size and a fingerprint of the terrain tables, so a run never reuses
    a stale grid or one with a different resolution.
    """
    fingerprint = compute_fingerprint(
        spark, [f"{data_dir}/{name}.parquet" for name in TERRAIN_TABLES]
    )
    table_path = f"{out_dir or new_scratch_path(spark)}/map_grid_{float(stride):.12g}px_{fingerprint}"
    is_cached = bool(list_committed_folders(spark, table_path))
    if not is_cached:
        terrain_grid(spark, data_dir, stride).write.parquet(
            next_version_folder(spark, table_path)
        )
    grid = spark.read.parquet(get_latest_folder(spark, table_path))
    log.info(
        "%s a map grid of %d cells.", "Reusing" if is_cached else "Built", grid.count()
    )
    return grid


def map_hillshade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scenario maps' hillshade on the map grid, median-imputing null elevations."""
    dem = spark.read.parquet(f"{data_dir}/dem_pixels.parquet")
    heights = sample_at_map_cells(
        dem.withColumn("elevation", F.col("elevation").cast("double"))
    )
    imputed = heights.fillna(exact_medians(heights, ["elevation"]))
    return compute_hillshade(
        imputed, MAP_CELL_KEY, study.FINE_ZONING.stride * study.PIXEL_METRES
    )


def resample_terrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    map_steps: Sequence[float] = (0.02, 0.08),
    pixel_metres: float = study.PIXEL_METRES,
) -> DataFrame:
    """Downsample the rasters to each map step by averaging, and derive the bands at that scale.

    This simulates a lower-resolution sensor: slopes flatten, and the TPI radius is ten cells.
    ``factor`` is the cell size in pixels, each ``pixel_metres`` wide. Elevations are rounded to
    whole metres, and nulls are not imputed. The output is written to ``resampled_terrain``,
    partitioned by factor. Use ``regrid_rasters`` for steps that are not a whole number of pixels.
    """
    dem = spark.read.parquet(f"{data_dir}/dem_pixels.parquet")
    flow_cells = spark.read.parquet(f"{data_dir}/flow_cells.parquet")
    if any(step_to_stride(step).denominator > 1 for step in map_steps):
        raise ValueError(
            f"These steps must be a multiple of {float(PIXEL_GRID.step)} degrees."
        )
    factors = sorted({int(step_to_stride(step)) for step in map_steps})
    cell_key = ["cell_row", "cell_col"]
    cell_means = (
        dem.withColumns(_flow_cell_columns())
        .join(flow_cells.hint("merge"), FLOW_CELL, "left")
        .join(vegetation_index(spark, data_dir).hint("merge"), PIXEL_KEY, "left")
        .withColumn("factor", F.explode(F.lit(factors)))
        .withColumn("cell_row", F.floor(F.col("pixel_row") / F.col("factor")))
        .withColumn("cell_col", F.floor(F.col("pixel_col") / F.col("factor")))
        .groupBy("factor", *cell_key)
        .agg(
            F.floor(F.avg("elevation") + 0.5).alias("elevation"),
            F.avg("flow_accum").alias("flow_accum"),
            F.avg("ndvi").alias("ndvi"),
        )
    )

    radius = study.TPI_RADIUS_PIXELS
    cell_metres = F.col("factor") * float(pixel_metres)
    tpi = F.col("elevation") - F.try_divide("circle_sum", "pixels")
    bands = (
        apply_kernel(
            cell_means,
            "elevation",
            radius,
            _compute_relief_inputs,
            RELIEF_COLUMNS,
            cell_key,
            ["factor"],
        )
        .withColumns({**_slope_and_aspect(cell_metres), "tpi": tpi})
        .withColumn("twi", topographic_wetness_index())
        .select("factor", *cell_key, cell_metres.alias("cell_m"), *TERRAIN_BANDS)
    )
    output_path = next_version_folder(
        spark, f"{out_dir or new_scratch_path(spark)}/resampled_terrain"
    )
    bands.write.partitionBy("factor").parquet(output_path)
    return spark.read.schema(bands.schema).parquet(output_path).select(*bands.columns)
