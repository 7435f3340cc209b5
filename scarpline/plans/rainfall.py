"""Gridded daily rainfall: yearly file selection, the cleaned archive, and point lookups.

Rainfall comes as one cube of day, latitude and longitude per year. A reading is masked (null or
NaN: not measured), a fill value (negative or implausibly large: treated as 0 mm) or a depth in
millimetres. A year without a usable file is treated as having no rainfall.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from scarpline import study
from scarpline.functions.dates import parse_epoch
from scarpline.operators.ordering import SKETCH_ACCURACY
from scarpline.operators.skew import (
    repartition_by_hash,
    prefilter_by_keys,
    skew_join,
    task_count,
)
from scarpline.plans.catalog import clean_events
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    compute_fingerprint,
    list_committed_folders,
    get_latest_folder,
    glob_paths,
    next_version_folder,
    write_marker,
    new_scratch_path,
)
from scarpline.sources.schemas import (
    CUBE_DIMENSIONS,
    CUBE_SUFFIX,
    RAIN_VARIABLES,
    SCHEMAS,
)
from scarpline.study import ANTECEDENT_DAYS, RAIN_FEATURES

log = logging.getLogger(__name__)

MAX_VALID_READING = 1e10
AXES = ["cell_day", "cell_lat", "cell_lon"]


def clean_rainfall(reading: Column) -> Column:
    """Return the rainfall in millimetres: null if masked, 0 for a fill value."""
    is_fill_value = ~reading.between(0.0, MAX_VALID_READING)
    return F.when(F.isnan(reading), None).when(is_fill_value, 0.0).otherwise(reading)


# File selection and auditing


def select_year_files(
    rain_files: DataFrame, years: tuple[int, int] = study.RAIN_YEARS
) -> DataFrame:
    """Return each ``year`` in ``years`` with its ``file_id``, ``epoch`` and ``status``.

    Selects the first cube, ordered by name and then id, whose file name contains the year.
    The status is ``ok`` or the reason the year is unusable: ``no_file``, ``bad_variable``,
    ``bad_dimensions`` or ``bad_units``.
    """
    exploded_year = F.explode(F.sequence(*map(F.lit, years))).alias("year")
    dimensions = F.transform("dimension_names", F.upper)
    has_lat, has_lon, has_time = (
        F.arrays_overlap(dimensions, F.lit(list(aliases)))
        for aliases in CUBE_DIMENSIONS.values()
    )
    status = (
        F.when(
            ~F.upper("variable_name").isin(*RAIN_VARIABLES).eqNullSafe(True),
            "bad_variable",
        )
        .when(~(has_lat & has_lon & has_time).eqNullSafe(True), "bad_dimensions")
        .when(F.isnull("epoch"), "bad_units")
        .otherwise("ok")
    )
    candidates = (
        rain_files.filter(F.col("file_name").endswith(CUBE_SUFFIX))
        .select("*", parse_epoch("time_units").alias("epoch"), exploded_year)
        .filter(F.col("file_name").contains(F.col("year").cast("string")))
        .withColumn(
            "file", F.struct("file_name", "file_id", "epoch", status.alias("status"))
        )
    )
    all_years = rain_files.sparkSession.range(1, numPartitions=1).select(exploded_year)
    return (
        candidates.unionByName(all_years, allowMissingColumns=True)
        .groupBy("year")
        .agg(F.min("file").alias("file"))
        .select("year", "file.file_id", "file.epoch", "file.status")
        .fillna({"status": "no_file"})
    )


def rain_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file and epoch of each supported year, or the reason the year is unusable."""
    return select_year_files(spark.read.parquet(f"{data_dir}/rain_files.parquet"))


def rain_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cube's axes, missing days and invalid values, to help debug zero rainfall.

    A single scan counts the readings by each of their three coordinates, so only per-axis
    aggregates are shuffled, regardless of cube size.
    """
    rain_files = spark.read.parquet(f"{data_dir}/rain_files.parquet")
    rain_cells = spark.read.parquet(f"{data_dir}/rain_cells.parquet")

    reading = F.col("rain_mm")
    is_masked = reading.isNull() | F.isnan(reading)
    coordinates = F.array("lat", "lon", F.col("time_offset").cast("double"))
    axis_counts = (
        rain_cells.select(
            "file_id", "rain_mm", F.posexplode(coordinates).alias("axis", "value")
        )
        .groupBy("file_id", "axis", "value")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(is_masked).alias("masked"),
            F.count_if(~is_masked & ~reading.between(0.0, MAX_VALID_READING)).alias(
                "fill_values"
            ),
        )
    )
    lat, lon, offset = (
        F.when(F.col("axis") == axis, F.col("value")) for axis in range(3)
    )
    count_cols = ["cells", "masked", "fill_values"]
    file_stats = axis_counts.groupBy("file_id").agg(
        *(
            F.sum(F.when(F.col("axis") == 0, F.col(name))).alias(name)
            for name in count_cols
        ),
        F.count(lat).alias("lats"),
        F.count(lon).alias("lons"),
        F.count(offset).alias("days"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
        F.min(offset).cast("bigint").alias("first_offset"),
        F.max(offset).cast("bigint").alias("last_offset"),
    )
    first_offset = F.col("first_offset")
    last_offset = F.col("last_offset")
    return (
        rain_files.select("file_id", parse_epoch("time_units").alias("epoch"))
        .join(file_stats.hint("merge"), "file_id", "left")
        .select(
            "file_id",
            *(
                "cells",
                "lats",
                "lons",
                "days",
                "min_lat",
                "max_lat",
                "min_lon",
                "max_lon",
            ),
            F.date_add("epoch", first_offset.try_cast("int")).alias("first_day"),
            F.date_add("epoch", last_offset.try_cast("int")).alias("last_day"),
            (last_offset - first_offset + 1 - F.col("days")).alias("missing_days"),
            "masked",
            "fill_values",
        )
        .fillna(0, [*count_cols, "lats", "lons", "days", "missing_days"])
    )


# Daily archive


def join_year_files(rain_cells: DataFrame, year_files: DataFrame) -> DataFrame:
    """Return the cells of each year's file, adding ``day``, ``year`` and the year's ``first_day``.

    ``year_files`` has one ``file_id`` and ``epoch`` per calendar ``year``, so it is small enough
    to collect and broadcast. The file id filter is pushed down to the scan.
    """
    first_day = F.make_date("year", F.lit(1), F.lit(1)).alias("first_day")
    selected_files = (
        year_files.select("year", "file_id", "epoch", first_day).dropna().toArrow()
    )
    return (
        rain_cells.filter(F.col("file_id").isin(selected_files["file_id"].to_pylist()))
        .join(
            F.broadcast(rain_cells.sparkSession.createDataFrame(selected_files)),
            "file_id",
        )
        .withColumn("day", F.date_add("epoch", F.col("time_offset").cast("int")))
    )


def extract_daily_readings(rain_cells: DataFrame, year_files: DataFrame) -> DataFrame:
    """Return cleaned ``rainfall`` per day and grid point, limiting each usable file to its year."""
    return (
        join_year_files(rain_cells, year_files.filter(F.col("status") == "ok"))
        .filter(F.year("day") == F.col("year"))
        .select(
            "day",
            "lat",
            "lon",
            "year",
            clean_rainfall(F.col("rain_mm")).alias("rainfall"),
        )
    )


def daily_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rainfall per day and grid point for all usable years."""
    rain_cells = spark.read.parquet(f"{data_dir}/rain_cells.parquet")
    return extract_daily_readings(rain_cells, rain_year_files(spark, data_dir))


def rain_archive_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: tuple[int, int] = study.RAIN_YEARS,
) -> DataFrame:
    """Write the cleaned daily rainfall for ``years`` to ``rain_archive``, partitioned by year.

    Reloading a year supersedes its previous load, even if the new load is empty; other years are
    unchanged. Returns the full archive, reading each year from the latest committed load that
    covers it.
    """
    archive_dir = f"{out_dir or new_scratch_path(spark)}/rain_archive"
    rain_files = spark.read.parquet(f"{data_dir}/rain_files.parquet")
    rain_cells = spark.read.parquet(f"{data_dir}/rain_cells.parquet")

    # There is at most one usable file per year, which bounds the broadcast size.
    year_files = select_year_files(rain_files, years)
    usable_files = year_files.filter(F.col("status") == "ok")
    skipped_files = rain_files.join(
        F.broadcast(usable_files), "file_id", "left_anti"
    ).select("file_name")
    for file in skipped_files.toLocalIterator():
        log.warning("Rainfall file left out of this load: %s", file.file_name)

    daily_df = extract_daily_readings(rain_cells, year_files)
    version_dir = next_version_folder(spark, archive_dir)
    write_marker(spark, f"{version_dir}/_COVERS_{years[0]}_{years[1]}")
    daily_df.write.mode("append").partitionBy("year").parquet(version_dir)

    latest_paths: dict[int, str] = {}
    for committed_dir in list_committed_folders(spark, archive_dir):
        for marker in glob_paths(spark, f"{committed_dir}/_COVERS_*"):
            first, last = sorted(map(int, marker.split("_")[-2:]))
            latest_paths = {
                year: path
                for year, path in latest_paths.items()
                if not first <= year <= last
            }
        for path in glob_paths(spark, f"{committed_dir}/year=*"):
            latest_paths[int(path.rpartition("=")[2])] = path
    archive_df = (
        spark.read.schema(daily_df.schema)
        .option("basePath", archive_dir)
        .parquet(*latest_paths.values())
    )
    return archive_df.select(*daily_df.columns)


def antecedent_rainfall(*partition_cols: str) -> Column:
    """Sum a grid point's rainfall over the previous three days; null unless all three are known.

    A grid point has at most one row per day, which bounds the window partition size.
    ``partition_cols`` names the column, if any, that the grid points were repartitioned by.
    """
    window = Window.partitionBy(*partition_cols, "lat", "lon").orderBy("day")
    is_consecutive = F.lag("day", ANTECEDENT_DAYS).over(window) == F.date_sub(
        "day", ANTECEDENT_DAYS
    )
    total = sum(
        F.lag("rainfall", lag).over(window) for lag in range(ANTECEDENT_DAYS, 0, -1)
    )
    return F.when(is_consecutive, total)


def estimate_rain_partitions(spark: SparkSession, data_dir: str) -> int:
    """Estimate partitions for sorting rainfall from the row count, as file size is a poor proxy."""
    return task_count(
        spark, spark.read.parquet(f"{data_dir}/rain_cells.parquet").count()
    )


def rolling_antecedent_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-day antecedent rainfall per day and grid point, a proxy for soil saturation."""
    daily_df = daily_rain(spark, data_dir).select("day", "lat", "lon", "rainfall")
    partitioned_df = repartition_by_hash(
        daily_df, estimate_rain_partitions(spark, data_dir), ["lat", "lon"]
    )
    return partitioned_df.withColumn(
        "rainfall_3d_cum", antecedent_rainfall("deal")
    ).drop("deal")


def storm_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's highest daily rainfall and its antecedent total as a candidate scenario.

    The scenarios are used for mapping. Ties go to the earliest day, then the smallest coordinates.
    """
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("rainfall"), "day", "lat", "lon"
    )
    # Spark keeps only the top row per year in each task before shuffling by year.
    return (
        rolling_antecedent_rain(spark, data_dir)
        .dropna(subset=RAIN_FEATURES)
        .select(F.year("day").alias("year"), "*")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )


def monthly_rain_and_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly rainfall statistics for the whole grid with the region's landslide counts."""
    monthly_rain = (
        daily_rain(spark, data_dir)
        .groupBy("year", F.month("day").alias("month"))
        .agg(
            F.count("rainfall").alias("readings"),
            F.avg("rainfall").alias("mean_rainfall"),
            F.max("rainfall").alias("max_rainfall"),
        )
    )
    monthly_events = (
        clean_events(spark, data_dir)
        .groupBy(
            F.year("event_time").alias("year"), F.month("event_time").alias("month")
        )
        .agg(F.count("*").alias("events"))
    )
    return monthly_rain.join(monthly_events, ["year", "month"], "full").fillna(
        0, ["readings", "events"]
    )


def rain_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of wet-day rainfall by month, to show how extreme a scenario is."""
    percentiles = F.percentile_approx("rainfall", [0.5, 0.95, 0.99], SKETCH_ACCURACY)
    return (
        daily_rain(spark, data_dir)
        .filter(F.col("rainfall") > 0)
        .groupBy(F.month("day").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p95"),
            percentiles[2].alias("p99"),
        )
    )


# Point lookups. Day, latitude and longitude are each snapped to the nearest value on the axis of
# that year's cube, with no distance limit. Axes may be irregular and vary by year, so each is
# stored as a table of intervals between consecutive values, assigned to equal-width bins. Snapping
# is then an equi-join on year and bin, and the reading lookup an equi-join on the snapped values.


class RainGrid(NamedTuple):
    """The yearly cubes' ``readings``, axis intervals (``gaps``) and per-axis ``extents``.

    ``files`` maps each year to its file id.
    """

    readings: DataFrame
    gaps: DataFrame
    extents: dict[int, Row]
    files: dict[int, int]


def _year_month_key() -> Column:
    """Build a YYYYMM key, such as 202007, from the cube's year and the month of ``cell_day``."""
    first_day = F.make_date("rain_year", F.lit(1), F.lit(1))
    month = F.month(F.date_add(first_day, F.col("cell_day").cast("int")))
    return (F.col("rain_year") * 100 + month).alias("period")


def index_cubes(
    rain_cells: DataFrame, year_files: DataFrame, axes_table: str | None = None
) -> RainGrid:
    """Index the axes of the cubes listed in ``year_files`` in a single scan.

    If ``axes_table`` is given, the axes are cached there and later calls skip the scan.
    """
    spark = rain_cells.sparkSession
    ensure_checkpoint_dir(spark)
    selected_files = year_files.select("year", "file_id", "epoch").toArrow()
    # Day offsets are relative to the start of the cube's year, even for days outside that year.
    readings = join_year_files(
        rain_cells, spark.createDataFrame(selected_files)
    ).select(
        "file_id",
        F.col("year").alias("rain_year"),
        F.datediff("day", "first_day").cast("double").alias("cell_day"),
        F.col("lat").alias("cell_lat"),
        F.col("lon").alias("cell_lon"),
        "rain_mm",
    )
    axis_window = Window.partitionBy("rain_year", "axis").orderBy("below")
    intervals = (
        readings.select(
            "rain_year", F.posexplode(F.array(*AXES)).alias("axis", "below")
        )
        .distinct()
        .withColumn("above", F.lead("below").over(axis_window))
        .withColumn("is_first", F.isnull(F.lag("below").over(axis_window)))
    )
    if axes_table is None:
        intervals = intervals.checkpoint()
    else:
        if not list_committed_folders(spark, axes_table):
            intervals.write.parquet(next_version_folder(spark, axes_table))
        intervals = spark.read.parquet(get_latest_folder(spark, axes_table))
    extents = intervals.groupBy("axis").agg(
        F.min("below").alias("least"),
        F.max("below").alias("greatest"),
        F.count("*").alias("gaps"),
        F.count_if("is_first").alias("years"),
    )
    return RainGrid(
        readings.select("*", _year_month_key()),
        intervals,
        {extent.axis: extent for extent in extents.collect()},
        dict(
            zip(
                selected_files["year"].to_pylist(),
                selected_files["file_id"].to_pylist(),
            )
        ),
    )


def load_rain_grid(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    years: tuple[int, int] = study.RAIN_YEARS,
    by_month: bool = False,
) -> RainGrid:
    """Load and index the usable cubes for ``years``. If there are none, every lookup returns 0.

    If ``cache_dir`` is set, the axes are cached until the rainfall tables change. With
    ``by_month`` the readings are also cached, partitioned by month, to serve many small lookups.
    """
    paths = glob_paths(spark, f"{data_dir}/rain_{{files,cells}}.parquet")
    cache_path = None
    if len(paths) == 2:
        rain_files = spark.read.parquet(f"{data_dir}/rain_files.parquet")
        rain_cells = spark.read.parquet(f"{data_dir}/rain_cells.parquet")
        if cache_dir:
            cache_path = f"{cache_dir}/rain_{years[0]}_{years[1]}_{compute_fingerprint(spark, paths)}"
    else:
        rain_files = spark.createDataFrame([], SCHEMAS["rain_files"])
        rain_cells = spark.createDataFrame([], SCHEMAS["rain_cells"])
    is_selected = (F.col("status") == "ok") & F.col("year").between(*years)
    year_files = select_year_files(rain_files).filter(is_selected)
    grid = index_cubes(
        rain_cells, year_files, f"{cache_path}/axes" if cache_path else None
    )
    if cache_path and by_month:
        if not list_committed_folders(spark, f"{cache_path}/readings"):
            partitioned_df = grid.readings.repartitionByRange(
                estimate_rain_partitions(spark, data_dir), "period", *AXES
            )
            partitioned_df.write.partitionBy("period").parquet(
                next_version_folder(spark, f"{cache_path}/readings")
            )
        version_dir = get_latest_folder(spark, f"{cache_path}/readings")
        grid = grid._replace(
            readings=spark.read.schema(grid.readings.schema).parquet(version_dir)
        )
    if not grid.extents:
        log.warning(
            "There is no usable rainfall file; both rainfall features will be 0."
        )
    return grid


def _snap_to_axis(
    points: DataFrame, grid: RainGrid, axis: int, target: Column, ties_up: bool
) -> DataFrame:
    """Add the value on ``axis`` that is nearest to ``target``; null if either is missing."""
    _, axis_min, axis_max, interval_count, year_count = grid.extents.get(
        axis, (axis, 0.0, 0.0, 0, 1)
    )
    last_bin = interval_count // year_count

    def get_bin_index(value: Column) -> Column:
        fraction = (value - axis_min) / (axis_max - axis_min or 1.0)
        return F.floor(
            F.when(fraction < 0, 0.0).when(fraction > 1, 1.0).otherwise(fraction)
            * last_bin
        )

    # The first and last intervals of an axis are open-ended, to cover out-of-range values.
    below = F.col("below")
    above = F.col("above")
    is_first = F.col("is_first")
    bins = F.sequence(
        F.when(is_first, 0).otherwise(get_bin_index(below)),
        F.coalesce(get_bin_index(above), F.lit(last_bin)),
    )
    binned_intervals = grid.gaps.filter(F.col("axis") == axis).withColumn(
        "bin", F.explode(bins)
    )
    # There is one row per interval, plus one for each bin boundary that an interval crosses.
    binned_interval_count = interval_count + year_count * last_bin

    is_in_interval = (is_first | (target >= below)) & (
        above.isNull() | (target < above)
    )
    dist_above = above - target
    dist_below = target - below
    nearest = F.when(
        dist_above <= dist_below if ties_up else dist_above < dist_below, above
    ).otherwise(below)
    binned_points = points.withColumn("bin", get_bin_index(target))
    return (
        skew_join(
            binned_points,
            binned_intervals,
            ["rain_year", "bin"],
            "left",
            binned_interval_count,
        )
        .filter(below.isNull() | is_in_interval)
        .select(*points.columns, nearest.alias(AXES[axis]))
    )


def with_nearest_reading(
    points: DataFrame, grid: RainGrid, day: Column, ties_up: bool = False
) -> DataFrame:
    """Add the nearest ``cell_lat``, ``cell_lon`` and ``rain_day``, with raw and cleaned rainfall.

    ``rain_mm`` is the raw reading and ``rainfall`` the cleaned one. In a year without a cube,
    ``rainfall`` is 0 and the other added columns are null. Ties between two axis values go to
    the smaller, or to the larger if ``ties_up``. ``points`` should be cheap to compute.
    """
    snapped = points.withColumns(
        {"rain_year": F.year(day), "day_no": F.dayofyear(day) - 1}
    )
    for axis, target in enumerate(["day_no", "latitude", "longitude"]):
        snapped = _snap_to_axis(snapped, grid, axis, F.col(target), ties_up)
    snapped = snapped.checkpoint()

    # Prune the scan to the files and months that the points need, and filter the readings by
    # join key before the shuffle.
    join_keys = [*AXES, "rain_year"]
    distinct_keys = snapped.select(*join_keys).dropna().distinct().checkpoint()
    period_counts = dict(distinct_keys.groupBy(_year_month_key()).count().collect())
    file_ids = sorted({grid.files[period // 100] for period in period_counts})
    readings = grid.readings.filter(
        F.col("file_id").isin(file_ids) & F.col("period").isin(*period_counts)
    )
    readings = readings.select(*join_keys, "rain_mm")
    key_count = sum(period_counts.values())
    readings = prefilter_by_keys(readings, distinct_keys, join_keys, key_count)
    rainfall = F.when(F.isnull("cell_day"), 0.0).otherwise(
        clean_rainfall(F.col("rain_mm"))
    )
    return skew_join(snapped, readings, join_keys, "left", key_count).select(
        *points.columns,
        "cell_lat",
        "cell_lon",
        F.date_add(F.trunc(day, "year"), F.col("cell_day").cast("int")).alias(
            "rain_day"
        ),
        "rain_mm",
        rainfall.alias("rainfall"),
    )


def with_rain_features(
    points: DataFrame, key: list[str], grid: RainGrid, day: Column
) -> DataFrame:
    """Add ``rainfall`` on ``day`` and ``rainfall_3d_cum``, the sum over the previous three days.

    Each day is looked up in the cube for its own year, in a single join. The sum is null if any
    of its days is masked. ``key`` must uniquely identify each point.
    """
    lags = range(ANTECEDENT_DAYS + 1)
    lagged_points = points.withColumn("days_back", F.explode(F.lit(list(lags))))
    same_day_rain, *prior_days_rain = (
        F.max(F.when(F.col("days_back") == lag, F.col("rainfall"))) for lag in lags
    )
    return (
        with_nearest_reading(lagged_points, grid, F.date_sub(day, "days_back"))
        .groupBy(*key)
        .agg(
            *(F.first(name).alias(name) for name in points.columns if name not in key),
            same_day_rain.alias("rainfall"),
            sum(prior_days_rain).alias("rainfall_3d_cum"),
        )
    )


def with_rain_features_for_day(
    points: DataFrame, grid: RainGrid, day: Column
) -> DataFrame:
    """Like ``with_rain_features``, for many points on a constant ``day``, such as a map's cells.

    Points with the same nearest grid point in every cube have the same rainfall, so they are
    deduplicated before the lookup. ``points`` is read twice, and ``grid`` should contain only the
    required years.
    """
    keyed_points, join_keys = points, []
    for year in sorted(grid.files) or [0]:
        for axis, target in enumerate(["latitude", "longitude"], start=1):
            points_with_year = keyed_points.withColumn("rain_year", F.lit(year))
            snapped = _snap_to_axis(
                points_with_year, grid, axis, F.col(target), ties_up=False
            )
            join_keys.append(f"{AXES[axis]}_{year}")
            # If the axis is empty, all points get the same key value.
            nearest = F.coalesce(AXES[axis], F.lit(0.0)).alias(join_keys[-1])
            keyed_points = snapped.select(*keyed_points.columns, nearest)

    coordinates = (F.min(name).alias(name) for name in ("latitude", "longitude"))
    locations = keyed_points.groupBy(*join_keys).agg(*coordinates).checkpoint()
    rain_features = with_rain_features(locations, join_keys, grid, day).select(
        *join_keys, *RAIN_FEATURES
    )
    enriched_df = skew_join(
        keyed_points, rain_features, join_keys, "left", locations.count()
    )
    return enriched_df.select(*points.columns, *RAIN_FEATURES)


def rain_quality_metrics(day: Column) -> dict[str, Column]:
    """Return aggregate expressions that measure lookup coverage for points with ``rainfall``."""
    rainfall = F.col("rainfall")
    return {
        "points": F.count("*"),
        "outside_years": F.count_if(~F.year(day).between(*study.RAIN_YEARS)),
        "zero_rain": F.count_if(rainfall == 0),
        "wet": F.count_if(rainfall > 0),
        "null_rain": F.count_if(rainfall.isNull()),
        "mean_rainfall": F.avg(rainfall),
    }


def log_rain_warnings(metrics: dict) -> None:
    """Log warnings for suspicious values in the results of ``rain_quality_metrics``."""
    if out_of_range_count := metrics["outside_years"]:
        log.warning(
            "%d points lie outside %d-%d and count as dry.",
            out_of_range_count,
            *study.RAIN_YEARS,
        )
    if metrics["points"] and metrics["zero_rain"] == metrics["points"]:
        log.warning(
            "Rainfall is 0 at every point; check the files' names, years and axes."
        )


def point_rain_nearest(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each survey point's rainfall, with the matched grid point and day."""
    points = spark.read.parquet(f"{data_dir}/survey_points.parquet").select(
        "point_id", "latitude", "longitude", F.to_date("event_date").alias("event_day")
    )
    enriched_df = with_nearest_reading(
        points, load_rain_grid(spark, data_dir, cache_dir), F.col("event_day")
    )
    return enriched_df.select(
        "point_id", "cell_lat", "cell_lon", "rain_day", "rainfall"
    )


def point_rain_antecedent(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each survey point's event-day rainfall and three-day antecedent total."""
    points = spark.read.parquet(f"{data_dir}/survey_points.parquet").select(
        "point_id", "latitude", "longitude", F.to_date("event_date").alias("event_day")
    )
    grid = load_rain_grid(spark, data_dir, cache_dir)
    enriched_df = with_rain_features(points, ["point_id"], grid, F.col("event_day"))
    return enriched_df.select("point_id", "event_day", *RAIN_FEATURES)


def rain_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the survey points per label that are dry, wet, masked or outside the rainfall years.

    ``all_zero`` suggests that no point matched a cube because of its dates, coordinates or naming.
    """
    points = spark.read.parquet(f"{data_dir}/survey_points.parquet").select(
        "point_id",
        "label",
        "latitude",
        "longitude",
        F.to_date("event_date").alias("event_day"),
    )
    return (
        with_rain_features(
            points, ["point_id"], load_rain_grid(spark, data_dir), F.col("event_day")
        )
        .groupBy("label")
        .agg(
            *(
                metric.alias(name)
                for name, metric in rain_quality_metrics(F.col("event_day")).items()
            ),
            F.avg("rainfall_3d_cum").alias("mean_3d_cum"),
        )
        .withColumn("all_zero", F.col("zero_rain") == F.col("points"))
    )
