"""Jobs that resample rasters of different resolutions to a common grid and sample it at points."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scarpline import study
from scarpline.operators.nearest import COORDINATE_COLUMNS
from scarpline.operators.regridding import (
    CELL_COLUMNS,
    Grid,
    interpolate,
    regrid,
    regrid_bands,
    regrid_classes,
)
from scarpline.operators.skew import skew_join
from scarpline.plans.terrain import (
    FLOW_CELL,
    FLOW_GRID,
    PIXEL_GRID,
    TERRAIN_TABLES,
    compute_relief_bands,
    vegetation_index,
    topographic_wetness_index,
)
from scarpline.plans.zonation import risk_zones
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    glob_paths,
    next_version_folder,
    new_scratch_path,
)
from scarpline.sources.schemas import SCHEMAS
from scarpline.study import MAP_CELL_KEY, PIXEL_KEY, TERRAIN_BANDS

MAP_GRID = Grid(Fraction(1, study.MAP_CELLS_PER_DEGREE))

# One grid coarser than the pixel grid, and a finer one whose origin is not pixel-aligned.
TARGET_GRIDS = (Grid(0.025), Grid(0.008, 0.003, 0.005))

Rasters = dict[str, tuple[DataFrame, Sequence[str], Grid]]


def load_source_rasters(
    spark: SparkSession,
    data_dir: str,
    pixel_grid: Grid,
    flow_grid: Grid,
    scene_grid: Grid,
) -> Rasters:
    """Return a mapping from band name to its raster, cell index columns and grid."""
    ensure_checkpoint_dir(spark)
    vegetation = (
        vegetation_index(spark, data_dir).select(*PIXEL_KEY, "ndvi").checkpoint()
    )
    return {
        "elevation": (
            spark.read.parquet(f"{data_dir}/dem_pixels.parquet"),
            PIXEL_KEY,
            pixel_grid,
        ),
        "flow_accum": (
            spark.read.parquet(f"{data_dir}/flow_cells.parquet"),
            FLOW_CELL,
            flow_grid,
        ),
        "ndvi": (vegetation, PIXEL_KEY, scene_grid),
    }


def on_grid(rasters: Rasters, target_grid: Grid) -> DataFrame:
    """Regrid all rasters, returning ``value`` and ``coverage`` per ``band`` and target cell."""
    band_dfs = [
        regrid(raster, key_cols, band, grid, target_grid).select(
            F.lit(band).alias("band"), "*"
        )
        for band, (raster, key_cols, grid) in rasters.items()
    ]
    return reduce(DataFrame.unionByName, band_dfs)


def _pivot_bands(rasters: Rasters) -> list[Column]:
    """Return aggregate expressions that pivot ``band``/``value`` rows into one column per band."""
    return [
        F.max(F.when(F.col("band") == band, F.col("value"))).alias(band)
        for band in rasters
    ]


def regrid_rasters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_grids: Sequence[Grid] = TARGET_GRIDS,
    pixel_grid: Grid = PIXEL_GRID,
    flow_grid: Grid = FLOW_GRID,
    scene_grid: Grid = PIXEL_GRID,
) -> DataFrame:
    """Resample elevation, flow and vegetation to grids of any step and origin, weighted by area.

    Each raster may have its own pixel size and origin. A cell's ``value`` is the mean of the
    overlapping non-null pixels, and ``coverage`` is the fraction of the cell they cover. Gaps are
    not filled.

    Writes one ``regridded_STEP_LATITUDE_LONGITUDE`` table per target grid, partitioned by band,
    with the step and origin in degrees on each row. The returned ``step`` is rounded to whole
    thousandths of a degree.
    """
    out_dir = out_dir or new_scratch_path(spark)
    rasters = load_source_rasters(spark, data_dir, pixel_grid, flow_grid, scene_grid)
    tables = []
    for target in sorted(set(target_grids)):
        cells = on_grid(rasters, target)
        grid_metadata = {
            name: F.lit(float(degrees)) for name, degrees in vars(target).items()
        }
        table_dir = next_version_folder(spark, f"{out_dir}/regridded_{target.label}")
        cells.withColumns(grid_metadata).write.partitionBy("band").parquet(table_dir)
        stored = spark.read.schema(cells.schema).parquet(table_dir)
        tables.append(
            stored.select(
                F.lit(round(target.step * 1000)).alias("step"), *cells.columns
            )
        )
    return reduce(DataFrame.unionByName, tables)


def regridded_bands_at_points(
    spark: SparkSession,
    data_dir: str,
    target_grid: Grid = TARGET_GRIDS[0],
    pixel_grid: Grid = PIXEL_GRID,
    flow_grid: Grid = FLOW_GRID,
    scene_grid: Grid = PIXEL_GRID,
) -> DataFrame:
    """Sample elevation, flow and vegetation at each survey point at a chosen resolution.

    Each point gets the area-weighted means of its ``target_grid`` cell, or null if it has no data.
    """
    rasters = load_source_rasters(spark, data_dir, pixel_grid, flow_grid, scene_grid)
    points = (
        spark.read.parquet(f"{data_dir}/survey_points.parquet")
        .select("point_id", *target_grid.cell_of(F.col("latitude"), F.col("longitude")))
        .toDF("point_id", *CELL_COLUMNS)
    )
    point_cells = points.select(*CELL_COLUMNS).distinct().checkpoint()
    cell_count = point_cells.count()
    band_aggs = _pivot_bands(rasters)
    cells = skew_join(
        on_grid(rasters, target_grid),
        point_cells,
        CELL_COLUMNS,
        "left_semi",
        cell_count,
    )
    sampled = skew_join(
        points,
        cells.groupBy(*CELL_COLUMNS).agg(*band_aggs),
        CELL_COLUMNS,
        "left",
        cell_count,
    )
    return sampled.select("point_id", *CELL_COLUMNS, *rasters)


def interpolated_bands_at_points(
    spark: SparkSession,
    data_dir: str,
    pixel_grid: Grid = PIXEL_GRID,
    flow_grid: Grid = FLOW_GRID,
    scene_grid: Grid = PIXEL_GRID,
) -> DataFrame:
    """Bilinearly interpolate elevation, flow and vegetation at each survey point.

    Each raster is interpolated between pixel centres on its native grid. Unlike a direct pixel
    lookup, values do not jump when a point moves a few metres. A band is null if none of the four
    surrounding pixels has data.
    """
    rasters = load_source_rasters(spark, data_dir, pixel_grid, flow_grid, scene_grid)
    points = spark.read.parquet(f"{data_dir}/survey_points.parquet").select(
        "point_id", *COORDINATE_COLUMNS
    )
    coords = points.select(*COORDINATE_COLUMNS).distinct().checkpoint()
    coord_count = coords.count()
    band_dfs = [
        interpolate(raster, key_cols, band, grid, coords, coord_count).withColumn(
            "band", F.lit(band)
        )
        for band, (raster, key_cols, grid) in rasters.items()
    ]
    pivoted = (
        reduce(DataFrame.unionByName, band_dfs)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(*_pivot_bands(rasters))
    )
    return skew_join(points, pivoted, COORDINATE_COLUMNS, "left", coord_count).select(
        "point_id", *rasters
    )


def regridded_terrain_bands(
    spark: SparkSession,
    data_dir: str,
    target_grid: Grid = TARGET_GRIDS[0],
    pixel_grid: Grid = PIXEL_GRID,
    flow_grid: Grid = FLOW_GRID,
    scene_grid: Grid = PIXEL_GRID,
) -> DataFrame:
    """Compute the seven terrain bands on ``target_grid`` from rasters of any step and origin.

    Elevation, flow and vegetation are resampled by area-weighted mean. Slope, aspect, wetness,
    curvature and topographic position are then derived at the target resolution. Cells without an
    elevation are omitted.
    """
    rasters = load_source_rasters(spark, data_dir, pixel_grid, flow_grid, scene_grid)
    elevation, flow, vegetation = (
        regrid(raster, key_cols, band, grid, target_grid)
        .select(*CELL_COLUMNS, "value")
        .toDF(*PIXEL_KEY, band)
        for band, (raster, key_cols, grid) in rasters.items()
    )
    cell_metres = float(target_grid.step * 1000) * study.KM_PER_DEGREE
    return (
        compute_relief_bands(elevation, pixel_metres=cell_metres)
        .join(flow.hint("merge"), PIXEL_KEY, "left")
        .join(vegetation.hint("merge"), PIXEL_KEY, "left")
        .withColumn("twi", topographic_wetness_index())
        .select(*PIXEL_KEY, *TERRAIN_BANDS)
        .toDF(*CELL_COLUMNS, *TERRAIN_BANDS)
    )


def regridded_risk_zones(
    spark: SparkSession, data_dir: str, target_grid: Grid = TARGET_GRIDS[0]
) -> DataFrame:
    """Resample the zonation maps to a grid of any step and origin, such as another agency's.

    Each cell gets the class with the largest ``share`` of its area, with ties going to the higher
    risk. Majority resampling can hide small high-risk areas, so ``worst_class`` reports the highest
    class that overlaps the cell.
    """
    classes = F.lit([study.MASKED_CLASS, *study.RISK_COLOURS])
    risk_level = F.array_position(classes, F.col("risk_class")).cast("int")
    zones = risk_zones(spark, data_dir)
    return regrid_classes(
        zones, MAP_CELL_KEY, risk_level, MAP_GRID, target_grid, ["layer"]
    ).select(
        "layer",
        *CELL_COLUMNS,
        F.element_at(classes, F.col("commonest")).alias("risk_class"),
        "share",
        F.element_at(classes, F.col("greatest")).alias("worst_class"),
        "coverage",
    )


def raster_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pixel_grid: Grid = PIXEL_GRID,
    flow_grid: Grid = FLOW_GRID,
    scene_grid: Grid = PIXEL_GRID,
) -> DataFrame:
    """Build the four terrain tables for downstream jobs from rasters of any step and origin.

    ``out_dir`` should be a data directory without terrain tables; the job fails if any exist.
    Elevation and each scene's reflectance bands are resampled by area-weighted mean and rounded.
    Flow accumulation counts upstream cells, so its mean is also rescaled to the new cell size, and
    positive values stay positive. Returns the number of ``rows`` in each ``table``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    if any(glob_paths(spark, f"{out_dir}/{name}.parquet") for name in TERRAIN_TABLES):
        raise ValueError(
            f"{out_dir} already has terrain tables; import into a folder without."
        )
    dem, flow, scenes, scene_pixels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet") for name in TERRAIN_TABLES
    )

    sr_bands = ["sr_b4", "sr_b5"]
    scene_pixels = scene_pixels.select("scene_id", *PIXEL_KEY, *sr_bands).distinct()
    dem = regrid_bands(dem, PIXEL_KEY, ["elevation"], pixel_grid, PIXEL_GRID)
    flow = regrid_bands(flow, FLOW_CELL, ["flow_accum"], flow_grid, FLOW_GRID)
    scene_pixels = regrid_bands(
        scene_pixels, PIXEL_KEY, sr_bands, scene_grid, PIXEL_GRID, ["scene_id"]
    )
    scaled_flow = F.col("flow_accum") * float((flow_grid.step / FLOW_GRID.step) ** 2)
    tables = [
        dem.withColumn("elevation", F.rint("elevation")),
        flow.withColumn(
            "flow_accum", F.greatest(F.rint(scaled_flow), F.signum(scaled_flow))
        ),
        scenes.select(*StructType.fromDDL(SCHEMAS["scenes"]).names),
        scene_pixels.withColumns({band: F.rint(band) for band in sr_bands}),
    ]

    counts = []
    for name, df in zip(TERRAIN_TABLES, tables, strict=True):
        schema = StructType.fromDDL(SCHEMAS[name])
        path = f"{out_dir}/{name}.parquet"
        df.toDF(*schema.names).to(schema).write.parquet(path)
        counts.append(
            spark.read.parquet(path)
            .agg(F.lit(name), F.count("*"))
            .toDF("table", "rows")
        )
    return reduce(DataFrame.unionByName, counts)
