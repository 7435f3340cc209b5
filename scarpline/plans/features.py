"""Stage two: add terrain and rainfall features to labelled points and catalog events."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline import study
from scarpline.functions.dates import parse_epoch, parse_event_time
from scarpline.operators.skew import skew_join
from scarpline.operators.tallies import ObservedMetrics
from scarpline.plans.band_store import stack_terrain_bands, with_stored_terrain
from scarpline.plans.catalog import clean_events, in_study_region, shifted_day
from scarpline.plans.cube_rainfall import cube_rain_features
from scarpline.plans.rainfall import (
    index_cubes,
    rain_quality_metrics,
    load_rain_grid,
    log_rain_warnings,
    with_nearest_reading,
    with_rain_features,
)
from scarpline.plans.safe_points import EVENT_COLUMNS, labelled_points
from scarpline.plans.terrain import (
    BoundingBox,
    load_slope_pixels,
    compute_study_bounds,
    with_terrain,
)
from scarpline.sources.csv_files import CSV_EXPORT_OPTIONS
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    list_committed_folders,
    get_latest_folder,
    next_version_folder,
    new_scratch_path,
)
from scarpline.sources.schemas import CUBE_SUFFIX
from scarpline.study import PIXEL_KEY, RAIN_FEATURES, TERRAIN_BANDS

log = logging.getLogger(__name__)

POINT_COLUMNS = ("point_id", "event_date", "latitude", "longitude", "label")
FEATURE_SCHEMA = """
    point_id bigint, event_date timestamp_ntz, latitude double, longitude double, label int,
    elevation double, slope double, aspect double, twi double, curvature double, tpi double,
    ndvi double, rainfall double, rainfall_3d_cum double"""

# In the publisher's file names, the year directly follows this marker.
YEAR_MARKER = "ind"

# Rainfall variable names accepted by each single-pass job (exact match).
MATCHED_VARIABLES = ("RAINFALL",)
ENRICHED_VARIABLES = ("RAINFALL", "rain", "rf")


# Training feature table


def is_complete(features: Sequence[str] = study.MEASURED_FEATURES) -> Column:
    """Return a condition that is true when all ``features`` are non-null."""
    return reduce(and_, map(F.isnotnull, features))


def point_features(
    spark: SparkSession,
    data_dir: str,
    points: DataFrame | None = None,
    cache_dir: str | None = None,
    cube_dir: str | None = None,
    band_store: bool = False,
) -> DataFrame:
    """Compute the nine features for labelled ``points``, keeping rows with missing values.

    ``points`` defaults to the survey points. Rainfall is read from the tables in ``data_dir``, or
    directly from the NetCDF files in ``cube_dir`` if given. With ``band_store``, terrain is read
    from the cached bands in ``cache_dir``.
    """
    if points is None:
        points = spark.read.parquet(f"{data_dir}/survey_points.parquet")
    points = points.select(*POINT_COLUMNS)
    event_day = F.to_date("event_date")
    if band_store:
        terrain_df = with_stored_terrain(
            points, stack_terrain_bands(spark, data_dir, cache_dir)
        )
    else:
        terrain_df = with_terrain(spark, data_dir, points)
    if cube_dir:
        rain_df = cube_rain_features(points, "point_id", event_day, cube_dir)
    else:
        grid = load_rain_grid(spark, data_dir, cache_dir)
        rain_df = with_rain_features(
            points.drop("label"), ["point_id"], grid, event_day
        )
    rain_df = rain_df.select("point_id", *RAIN_FEATURES)
    features_df = terrain_df.join(rain_df.hint("merge"), "point_id", "left")
    return features_df.select(*POINT_COLUMNS, *TERRAIN_BANDS, *RAIN_FEATURES)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    staged: bool = False,
    cube_dir: str | None = None,
    band_store: bool = False,
) -> DataFrame:
    """Write the labelled points that have all nine features to ``feature_table``.

    Uses the survey points or, if ``staged``, the stage-one output in ``out_dir``. Rainfall defaults
    to 0 for years without data, so those points are kept. Points with masked rainfall, on a nodata
    pixel or outside the raster are dropped. These cases are counted during the write and saved to
    the single-row ``feature_table_quality`` table.

    If ``cube_dir`` is given, rainfall is read directly from its NetCDF files. With ``band_store``,
    terrain bands are computed once and cached in ``out_dir`` for later runs.
    """
    cache_dir = out_dir
    out_dir = out_dir or new_scratch_path(spark)
    points = None
    if staged:
        points = spark.read.parquet(
            get_latest_folder(spark, f"{out_dir}/training_points")
        )
    features_df = point_features(
        spark, data_dir, points, cache_dir, cube_dir, band_store
    )

    output_path = next_version_folder(spark, f"{out_dir}/feature_table")
    quality_metrics = _observe_quality_metrics(features_df)
    quality_metrics.rows.filter(is_complete()).write.parquet(output_path)
    quality_metrics.as_row().write.parquet(
        next_version_folder(spark, f"{out_dir}/feature_table_quality")
    )
    _log_quality_metrics(quality_metrics.totals)
    return spark.read.parquet(output_path)


def feature_table_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the quality metrics recorded when ``feature_table`` was written to ``out_dir``.

    Builds the table first if no metrics exist yet.
    """
    out_dir = out_dir or new_scratch_path(spark)
    if not list_committed_folders(spark, f"{out_dir}/feature_table_quality"):
        build_feature_table(spark, data_dir, out_dir)
    return spark.read.parquet(
        get_latest_folder(spark, f"{out_dir}/feature_table_quality")
    )


def _observe_quality_metrics(features_df: DataFrame) -> ObservedMetrics:
    """Attach rainfall quality metrics and counts of dropped and kept points to ``features_df``."""
    counts = {
        "without_terrain": ~is_complete(TERRAIN_BANDS),
        "without_rain": ~is_complete(RAIN_FEATURES),
        "dropped": ~is_complete(),
        "slides": is_complete() & (F.col("label") == 1),
        "safe": is_complete() & (F.col("label") == 0),
    }
    counts = {name: F.count_if(condition) for name, condition in counts.items()}
    return ObservedMetrics(
        features_df, rain_quality_metrics(F.col("event_date")) | counts
    )


def _log_quality_metrics(metrics: dict) -> None:
    log_rain_warnings(metrics)
    dropped_percent = 100 * metrics["dropped"] / max(metrics["points"], 1)
    log.info(
        "Dropped %d incomplete points (%.1f%%).", metrics["dropped"], dropped_percent
    )
    log.info("Kept %(slides)d slides and %(safe)d safe points.", metrics)


def catalog_to_training_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
    ratio: int = 3,
    buffer: float = 0.02,
    seed: int = 7,
    box: Sequence[float] | None = None,
    infer_dates: bool = False,
    cube_dir: str | None = None,
) -> DataFrame:
    """Run stages one and two with custom sampling settings, writing each stage's output as CSV.

    ``training_points_csv`` contains all points in shuffled order. ``feature_table_csv`` contains
    the complete ones and can be passed to ``train_and_evaluate`` as ``training_csv``. Without a
    ``box``, safe points are sampled from the elevation raster, excluding its border pixels, which
    have no slope.

    Returns every point with its features and a ``complete`` flag. If the region has no usable
    events, logs an error, writes no output and returns an empty DataFrame.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or new_scratch_path(spark)
    output_columns = [
        *EVENT_COLUMNS,
        "label",
        *TERRAIN_BANDS,
        *RAIN_FEATURES,
        "complete",
    ]
    events = clean_events(spark, data_dir, csv_path, infer_dates)
    events = events.select(*EVENT_COLUMNS).checkpoint()
    if events.isEmpty():
        log.error(
            "The catalog has no usable event in the study region; no points were stored."
        )
        empty_df = spark.createDataFrame(
            [], f"{FEATURE_SCHEMA}, event_id bigint, complete boolean"
        )
        return empty_df.withColumnRenamed("event_date", "event_time").select(
            *output_columns
        )
    if box is None:
        dem = spark.read.parquet(f"{data_dir}/dem_pixels.parquet")
        box = compute_study_bounds(dem, margin_pixels=1) or (0.0, 0.0, 0.0, 0.0)

    sampled_points = labelled_points(events, BoundingBox(*box), ratio, buffer, seed)
    sampled_points = sampled_points.withColumnRenamed("event_time", "event_date")
    points_path = next_version_folder(spark, f"{out_dir}/training_points_csv")
    label_metrics = ObservedMetrics(
        sampled_points, {"slides": F.sum("label"), "safe": F.sum(1 - F.col("label"))}
    )
    label_metrics.rows.write.options(**CSV_EXPORT_OPTIONS).csv(points_path)
    log.info("Stored %(slides)d slides and %(safe)d safe points.", label_metrics.totals)

    points = (
        spark.read.options(**CSV_EXPORT_OPTIONS)
        .schema(sampled_points.schema)
        .csv(points_path)
    )
    quality_metrics = _observe_quality_metrics(
        point_features(spark, data_dir, points, cube_dir=cube_dir)
    )
    features_df = quality_metrics.rows.checkpoint()
    features_path = next_version_folder(spark, f"{out_dir}/feature_table_csv")
    features_df.filter(is_complete()).write.options(**CSV_EXPORT_OPTIONS).csv(
        features_path
    )
    _log_quality_metrics(quality_metrics.totals)
    return (
        features_df.join(
            points.select("point_id", "event_id").hint("merge"), "point_id"
        )
        .withColumns({"event_time": F.col("event_date"), "complete": is_complete()})
        .select(*output_columns)
    )


def feature_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the survey points dropped for missing terrain or rainfall features, by label."""
    return (
        point_features(spark, data_dir)
        .groupBy("label")
        .agg(
            F.count("*").alias("points"),
            F.count_if(~is_complete(TERRAIN_BANDS)).alias("without_terrain"),
            F.count_if(~is_complete(RAIN_FEATURES)).alias("without_rain"),
            F.count_if(~is_complete()).alias("dropped"),
        )
        .withColumn("dropped_percent", 100 * F.col("dropped") / F.col("points"))
    )


# Single-pass jobs. These predate the training table and keep legacy behaviour that downstream
# consumers rely on: a file is used for whichever year appears in its name, nearest-grid-point ties
# resolve to the larger coordinate, and readings are passed through as is, including fill values.


def _year_from_file_name() -> Column:
    """Parse the year after the first ``YEAR_MARKER`` in a cube's file name, or null if absent."""
    after_marker = F.get(F.split("file_name", YEAR_MARKER, limit=2), 1)
    year = F.regexp_extract(after_marker, r"^\d{4}", 0).try_cast("int")
    return F.when(F.col("file_name").endswith(CUBE_SUFFIX), year)


def _first_file_per_year(rain_files: DataFrame) -> DataFrame:
    """Return the first file for each parsed ``year``, ordered by file name and then file ID.

    Years have four digits, so the result is small enough to broadcast.
    """
    epoch = parse_epoch("time_units").alias("epoch")
    return (
        rain_files.groupBy(_year_from_file_name().alias("year"))
        .agg(
            F.min(F.struct("file_name", "file_id", "variable_name", epoch)).alias(
                "file"
            )
        )
        .dropna(subset="year")
        .select("year", "file.*")
    )


def rain_file_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rainfall file's parsed year and the number of study-region events matched to it.

    Uses the same file selection as the single-pass jobs, so it shows which files they need.
    """
    rain_files = spark.read.parquet(f"{data_dir}/rain_files.parquet")
    events_per_year = (
        spark.read.parquet(f"{data_dir}/slide_reports.parquet")
        .filter(in_study_region(spark))
        .groupBy(F.year(parse_event_time("event_date")).alias("year"))
        .agg(F.count("*").alias("events"))
    )
    selected_files = (
        _first_file_per_year(rain_files)
        .join(F.broadcast(events_per_year), "year", "left")
        .select("file_id", F.lit(True).alias("serves"), "events")
    )
    return (
        rain_files.select("file_id", "file_name", _year_from_file_name().alias("year"))
        .join(F.broadcast(selected_files), "file_id", "left")
        .fillna({"serves": False, "events": 0})
    )


def match_rain_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add daily rainfall to the study-region events whose year has a rainfall file.

    Writes matched events to ``events_with_rainfall`` and reports without a parseable date to
    ``undated_reports``. If no event matches, all dated events are written to ``events_template``
    instead, so that downstream steps can be tested against the schema.
    """
    out_dir = out_dir or new_scratch_path(spark)
    rain_files = spark.read.parquet(f"{data_dir}/rain_files.parquet")
    rain_cells = spark.read.parquet(f"{data_dir}/rain_cells.parquet")
    reports = (
        spark.read.parquet(f"{data_dir}/slide_reports.parquet")
        .filter(in_study_region(spark))
        .withColumn("event_day", F.to_date(parse_event_time("event_date")))
    )
    undated_reports = reports.filter(F.isnull("event_day")).drop("event_day")
    undated_reports.write.parquet(
        next_version_folder(spark, f"{out_dir}/undated_reports")
    )

    selected_files = spark.createDataFrame(_first_file_per_year(rain_files).toArrow())
    matched_events = (
        reports.withColumn("year", F.year("event_day"))
        .join(F.broadcast(selected_files), "year")
        .select(*reports.columns, "file_id")
    )
    grid = index_cubes(
        rain_cells,
        selected_files.filter(F.col("variable_name").isin(*MATCHED_VARIABLES)),
    )
    result = with_nearest_reading(
        matched_events, grid, F.col("event_day"), ties_up=True
    ).select(
        *matched_events.columns,
        F.nanvl("rain_mm", F.lit(None)).alias("daily_rainfall_mm"),
    )

    if matched_events.isEmpty():
        log.warning(
            "No event lies in a year with a rainfall file; writing a template instead."
        )
        events = reports.dropna(subset="event_day")
        events.write.parquet(next_version_folder(spark, f"{out_dir}/events_template"))
    else:
        output_path = next_version_folder(spark, f"{out_dir}/events_with_rainfall")
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    return result.select(
        "event_id", "event_day", "latitude", "longitude", "file_id", "daily_rainfall_mm"
    )


def enrich_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    demo_dates: bool = False,
) -> DataFrame:
    """Enrich the study-region events with daily rainfall, elevation, slope and aspect.

    Writes the result to ``enriched_events``, excluding events with missing rainfall or elevation.
    Reports without a parseable date are written to ``undated_reports``. With ``demo_dates``, event
    dates are first replaced with random dates that have rainfall data.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or new_scratch_path(spark)
    rain_files = spark.read.parquet(f"{data_dir}/rain_files.parquet")
    rain_cells = spark.read.parquet(f"{data_dir}/rain_cells.parquet")
    for file in (
        rain_files.filter(F.isnull(_year_from_file_name()))
        .select("file_name")
        .toLocalIterator()
    ):
        log.warning(
            "Skipped a file that is not the cube of a named year: %s", file.file_name
        )

    event_day = (
        shifted_day() if demo_dates else F.to_date(parse_event_time("event_date"))
    )
    reports = (
        spark.read.parquet(f"{data_dir}/slide_reports.parquet")
        .filter(in_study_region(spark))
        .withColumn("event_day", event_day)
    )
    undated_reports = reports.filter(F.isnull("event_day")).drop("event_day")
    undated_reports.write.parquet(
        next_version_folder(spark, f"{out_dir}/undated_reports")
    )
    events = reports.dropna(subset=["event_day", "latitude", "longitude"])

    supported_files = _first_file_per_year(rain_files).filter(
        F.col("variable_name").isin(*ENRICHED_VARIABLES)
    )
    grid = index_cubes(rain_cells, supported_files)
    events_with_rain = (
        with_nearest_reading(events, grid, F.col("event_day"), ties_up=True)
        .dropna(subset="rain_mm")
        .select(
            *events.columns,
            F.col("rain_mm").alias("daily_rainfall_mm"),
            F.floor(F.col("latitude") * study.PIXELS_PER_DEGREE).alias("pixel_row"),
            F.floor(F.col("longitude") * study.PIXELS_PER_DEGREE).alias("pixel_col"),
        )
        .checkpoint()
    )

    event_count = events_with_rain.count()
    pixel_keys = (
        events_with_rain.select(*PIXEL_KEY)
        if event_count <= study.BROADCAST_ROWS
        else None
    )
    terrain_df = load_slope_pixels(spark, data_dir, pixel_keys).dropna(
        subset="elevation"
    )
    band_renames = {
        "elevation": "elevation_m",
        "slope": "slope_deg",
        "aspect": "aspect_deg",
    }
    enriched_events = skew_join(
        events_with_rain, terrain_df, PIXEL_KEY, "inner", event_count
    )

    output_path = next_version_folder(spark, f"{out_dir}/enriched_events")
    enriched_events.drop(*PIXEL_KEY).withColumnsRenamed(band_renames).write.parquet(
        output_path
    )
    return spark.read.parquet(output_path).select(
        *(
            "event_id",
            "event_day",
            "latitude",
            "longitude",
            "event_title",
            "daily_rainfall_mm",
        ),
        *band_renames.values(),
    )
