"""Streaming jobs that ingest Parquet files from a landing folder.

Data can arrive years late, duplicated and out of order, so no job uses a watermark and no late rows
are dropped. Results do not depend on micro-batch boundaries. A job restarted with the same
``out_dir`` resumes from its checkpoint without losing or duplicating rows.

With the default ``trigger``, a job processes all available data and returns its output table.
With a trigger such as ``{"processingTime": "5 minutes"}``, it runs until stopped.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scarpline import study
from scarpline.functions.dates import parse_event_time
from scarpline.operators.skew import prefilter_by_keys, skew_join
from scarpline.plans.catalog import in_study_region
from scarpline.plans.features import FEATURE_SCHEMA, POINT_COLUMNS, is_complete
from scarpline.plans.forest import Forest, ForestSettings, fit_forest, with_scores
from scarpline.plans.maps import scenario_array
from scarpline.plans.rainfall import (
    antecedent_rainfall,
    extract_daily_readings,
    load_rain_grid,
    rain_year_files,
    with_rain_features,
)
from scarpline.plans.terrain import (
    TERRAIN_TABLES,
    build_pixel_composite,
    is_clear_scene,
    terrain_bands,
)
from scarpline.plans.training_data import training_matrix
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    compute_fingerprint,
    list_committed_folders,
    get_latest_folder,
    glob_paths,
    next_version_folder,
)
from scarpline.sources.schemas import SCHEMAS
from scarpline.study import ANTECEDENT_DAYS, PIXEL_KEY, RAIN_FEATURES, TERRAIN_BANDS

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
MAX_FILES_PER_TRIGGER = 1000

BAND_SCHEMA = """
    pixel_row bigint, pixel_col bigint, elevation double, slope double, aspect double, twi double,
    curvature double, tpi double, ndvi double, tile bigint"""
ALERT_SCHEMA = """
    scenario string, day date, lat double, lon double, rainfall double, rainfall_3d_cum double"""
COMPOSITE_SCHEMA = """
    pixel_row bigint, pixel_col bigint, observations bigint, median_b4 double, median_b5 double,
    ndvi double"""

# Salting spreads the duplicates of one event over at most this many tasks.
DEDUP_SALT_BUCKETS = 256

# Number of partitions in the latest reports table, which is hash-partitioned by event ID.
EVENT_PARTITIONS = 16

# A partition is compacted, dropping superseded rows, when it would reach this many folders.
COMPACTION_BATCHES = 16
ROWS_PER_FILE = 2_000_000


# Incremental tables. Each batch is one committed write, with a folder for every partition
# (``part``) it affects: a spatial tile, a month or a hash bucket of events. The partition count is
# bounded. A batch reads and compacts only its own partitions, so its cost does not grow with the
# rest of the table.


def pixel_tile_id() -> Column:
    """Return the numeric ID of the tile that contains a pixel."""
    tile_row, tile_col = (
        F.floor(F.col(index) / study.TILE_SIDE) for index in PIXEL_KEY
    )
    return tile_row * 1_000_000 + tile_col


def _list_active_folders(
    spark: SparkSession, table: str, parts: Collection[int] | None
) -> dict[int, list[str]]:
    """List each partition's committed folders, starting from its latest compaction."""
    part_glob = "*" if parts is None else "{" + ",".join(map(str, parts)) + "}"
    committed = set(list_committed_folders(spark, table))
    active_folders = defaultdict(list)
    for folder in glob_paths(spark, f"{table}/write=*/part={part_glob}/is_whole=*"):
        version_folder, part, compaction_flag = folder.rsplit("/", 2)
        if version_folder in committed:
            folders = active_folders[int(part.removeprefix("part="))]
            if compaction_flag == "is_whole=true":
                folders.clear()
            folders.append(folder)
    return active_folders


def read_partitions(
    spark: SparkSession,
    table: str,
    schema: StructType,
    parts: Collection[int] | None = None,
) -> DataFrame:
    """Read the committed rows of the given partitions, or of all if ``parts`` is None."""
    folders = list(
        chain.from_iterable(_list_active_folders(spark, table, parts).values())
    )
    reader = spark.read.option("basePath", table) if folders else spark.read
    return reader.schema(schema).parquet(*folders).select(*schema.names)


def append_to_partitions(
    rows: DataFrame,
    table: str,
    compact: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
) -> list[int]:
    """Append ``rows`` to a table partitioned by ``part`` and return the affected partitions.

    ``rows`` should be checkpointed. A partition that spans too many batches is rewritten in full
    using ``compact``. Write parallelism accounts for its existing rows, however small the batch is.
    """
    spark = rows.sparkSession
    counts_by_part = dict(rows.groupBy("part").count().collect())
    if not counts_by_part:
        return []
    active_folders = _list_active_folders(spark, table, counts_by_part)
    parts_to_compact = [
        part
        for part, folders in active_folders.items()
        if len(folders) + 1 >= COMPACTION_BATCHES
    ]
    needs_compaction = F.col("part").isin(parts_to_compact)
    row_count = sum(counts_by_part.values())
    if parts_to_compact:
        existing_df = read_partitions(spark, table, rows.schema, parts_to_compact)
        row_count += existing_df.count()
        combined_df = existing_df.unionByName(rows.filter(needs_compaction))
        rows = rows.filter(~needs_compaction).unionByName(compact(combined_df))

    # Range partitioning writes a small partition as one file and splits a large one across tasks.
    num_tasks = min(
        len(counts_by_part), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_tasks += row_count // ROWS_PER_FILE
    (
        rows.repartitionByRange(num_tasks, "part", F.xxhash64(*rows.columns))
        .withColumn("is_whole", needs_compaction)
        .write.partitionBy("part", "is_whole")
        .parquet(next_version_folder(spark, table))
    )
    return list(counts_by_part)


def get_latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    values = F.struct(*(name for name in changes.columns if name not in key))
    latest = changes.groupBy(*key).agg(F.max_by(values, "batch_id").alias("newest"))
    return latest.select(*key, "newest.*")


def upsert(
    changes: DataFrame,
    batch_id: int,
    table: str,
    key: list[str],
    part: Column | int = 0,
) -> None:
    """Upsert ``changes`` into a table by ``key``. Read the result with ``read_current_rows``.

    Parquet cannot be updated in place, and rewriting a large table for every batch is too costly.
    Instead, changed rows are appended with their batch ID and merged on read. Replaying a batch
    appends the same rows again, so the operation is idempotent for readers.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    versioned_df = changes.withColumns(
        {"batch_id": F.lit(batch_id).cast("bigint"), "part": F.lit(part)}
    )
    append_to_partitions(
        versioned_df.checkpoint(), table, lambda rows: get_latest_per_key(rows, key)
    )


def read_current_rows(
    spark: SparkSession, table: str, schema: StructType, key: list[str]
) -> DataFrame:
    """Read the latest committed row per key of an upserted table; empty before the first commit."""
    versions = read_partitions(
        spark, table, StructType(list(schema)).add("batch_id", "long")
    )
    return get_latest_per_key(versions, key).drop("batch_id")


# Landslide reports. Streaming state is one small row per event, distributed across the state store.


def stream_clean_events(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append the study region's valid reports to ``clean_events`` and quarantine its invalid ones.

    In ``quarantined_reports``, ``status`` gives the reason: ``bad_date`` or ``no_coordinates``.
    """
    status = (
        F.when(F.isnull("event_time"), "bad_date")
        .when(F.isnull("latitude") | F.isnull("longitude"), "no_coordinates")
        .otherwise("clean")
    )
    reports = (
        spark.readStream.schema(SCHEMAS["slide_reports"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .filter(in_study_region(spark))
        .withColumn("event_time", parse_event_time("event_date"))
        .withColumn("status", status)
    )

    is_clean = F.col("status") == "clean"
    queries = [
        reports.filter(condition)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/progress/{table}")
        .trigger(**trigger)
        .start(f"{out_dir}/{table}")
        for table, condition in (
            ("clean_events", is_clean),
            ("quarantined_reports", ~is_clean),
        )
    ]
    try:
        # Poll both queries so that a failure in either is raised.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()

    clean = spark.read.schema(reports.schema).parquet(f"{out_dir}/clean_events")
    quarantined = spark.read.schema(reports.schema).parquet(
        f"{out_dir}/quarantined_reports"
    )
    return clean.unionByName(quarantined).select(
        "event_id", "event_date", "event_time", "latitude", "longitude", "status"
    )


def stream_monthly_event_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Count ``reports`` and distinct ``events`` per division and month into ``monthly_counts``."""
    table = f"{out_dir}/monthly_counts"
    key = ["country_name", "admin_division_name", "year", "month"]
    reports = (
        spark.readStream.schema(SCHEMAS["slide_reports"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .withColumn("event_time", parse_event_time("event_date"))
        .dropna(subset="event_time")
        .withColumns({"year": F.year("event_time"), "month": F.month("event_time")})
        .select(*key, "event_id")
    )

    # Counting deduplicated events avoids storing all of a month's IDs in a single state row.
    # Streams deduplicate only after the shuffle, so a salted pass runs first to limit skew.
    distinct_events = (
        reports.withColumn("salt", F.spark_partition_id() % DEDUP_SALT_BUCKETS)
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
        .withColumn("is_first", F.lit(True))
    )
    counts = (
        reports.withColumn("is_first", F.lit(False))
        .unionByName(distinct_events)
        .groupBy(*key)
        .agg(
            F.count_if(~F.col("is_first")).alias("reports"),
            F.count_if("is_first").alias("events"),
        )
    )
    (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/progress/monthly_counts")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, batch_id: upsert(batch_df, batch_id, table, key))
        .start()
        .awaitTermination()
    )
    return read_current_rows(spark, table, counts.schema, key)


def stream_latest_reports(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Upsert the most recently submitted version of each event into ``latest_reports``."""
    table = f"{out_dir}/latest_reports"
    key = ["event_id"]
    # Versions are ordered by these fields, nulls first, so ties are broken deterministically.
    version = F.struct(
        "submitted_at",
        "event_date",
        "latitude",
        "longitude",
        "landslide_size",
        "fatality_count",
    )
    latest = (
        spark.readStream.schema(SCHEMAS["slide_reports"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .groupBy("event_id")
        .agg(F.max(version).alias("version"))
        .select("event_id", "version.*")
    )
    part = F.pmod(F.xxhash64("event_id"), F.lit(EVENT_PARTITIONS))
    (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/progress/latest_reports")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: upsert(batch_df, batch_id, table, key, part)
        )
        .start()
        .awaitTermination()
    )
    return read_current_rows(spark, table, latest.schema, key)


# Survey points and field plots


def stream_point_features(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append features for new survey points to ``feature_table`` and quarantine incomplete points.

    Terrain and rainfall are read from ``data_dir`` at startup. They are materialized once, by tile
    and by month respectively, and reused across restarts. Each batch reads only the partitions its
    points need. Both outputs have one folder per batch, and a replayed batch skips any output that
    is already committed.
    """
    fingerprint = compute_fingerprint(
        spark, [f"{data_dir}/{name}.parquet" for name in TERRAIN_TABLES]
    )
    bands_table = f"{out_dir}/terrain_tiles_{fingerprint}"
    if not list_committed_folders(spark, bands_table):
        tiles = terrain_bands(spark, data_dir).withColumn("tile", pixel_tile_id())
        writer = tiles.hint("rebalance", "tile").write.partitionBy("tile")
        writer.parquet(next_version_folder(spark, bands_table))
    stored_bands = spark.read.schema(BAND_SCHEMA).parquet(
        get_latest_folder(spark, bands_table)
    )
    rain_grid = load_rain_grid(spark, data_dir, out_dir, by_month=True)
    feature_table = f"{out_dir}/feature_table"
    quarantine_table = f"{out_dir}/quarantined_points"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        points = batch_df.select(
            *POINT_COLUMNS,
            F.floor(F.col("latitude") * study.PIXELS_PER_DEGREE).alias("pixel_row"),
            F.floor(F.col("longitude") * study.PIXELS_PER_DEGREE).alias("pixel_col"),
        )
        counts_by_tile = dict(points.groupBy(pixel_tile_id()).count().collect())
        bands = stored_bands.filter(F.col("tile").isin(*counts_by_tile))
        point_count = sum(counts_by_tile.values())
        bands = prefilter_by_keys(bands, points, PIXEL_KEY, point_count)
        points_with_rain = with_rain_features(
            points, ["point_id"], rain_grid, F.to_date("event_date")
        )
        features = (
            skew_join(
                points_with_rain.checkpoint(), bands, PIXEL_KEY, "left", point_count
            )
            .select(*POINT_COLUMNS, *TERRAIN_BANDS, *RAIN_FEATURES)
            .checkpoint()
        )
        for table, condition in (
            (feature_table, is_complete()),
            (quarantine_table, ~is_complete()),
        ):
            batch_path = f"{table}/batch={batch_id}"
            if not list_committed_folders(spark, batch_path):
                features.filter(condition).write.parquet(
                    next_version_folder(spark, batch_path)
                )

    (
        spark.readStream.schema(SCHEMAS["survey_points"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .writeStream.option("checkpointLocation", f"{out_dir}/progress/point_features")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )
    feature_folders, quarantine_folders = (
        list_committed_folders(spark, f"{t}/batch=*")
        for t in (feature_table, quarantine_table)
    )
    points = spark.read.schema(FEATURE_SCHEMA).parquet(
        *feature_folders, *quarantine_folders
    )
    return points.select(
        "point_id",
        "label",
        *TERRAIN_BANDS,
        *RAIN_FEATURES,
        is_complete().alias("complete"),
    )


def stream_score_plots(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score incoming plots with the saved random forest and append the results to ``plot_scores``.

    If ``out_dir`` has no model yet, one is trained on the field plots in ``data_dir`` and saved,
    so that later runs score with the same model.
    """
    if not list_committed_folders(spark, f"{out_dir}/forest"):
        trained_forest = fit_forest(
            training_matrix(spark, data_dir), "plot_id", settings
        )
        trained_forest.nodes.write.parquet(
            next_version_folder(spark, f"{out_dir}/forest")
        )
    forest = Forest(spark.read.parquet(get_latest_folder(spark, f"{out_dir}/forest")))

    plots = (
        spark.readStream.schema(SCHEMAS["field_plots"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .withColumn("rain_slope_danger", F.col("rainfall_3d_cum") * F.col("slope"))
    )
    scores = with_scores(plots, forest).select(
        "plot_id",
        is_complete(forest.features).alias("scored"),
        "probability",
        "prediction",
    )
    (
        scores.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/progress/plot_scores")
        .trigger(**trigger)
        .start(f"{out_dir}/plot_scores")
        .awaitTermination()
    )
    return spark.read.schema(scores.schema).parquet(f"{out_dir}/plot_scores")


# Rainfall and satellite pixels. Any past reading may be needed again, and the full history is too
# large for a state store. Each batch is therefore appended to a history table that tolerates
# duplicates, and only the affected results are recomputed.


def stream_scenario_alerts(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append to ``scenario_alerts`` each grid point and day that meets a scenario's thresholds.

    Each alert is written once, as soon as that day and the three preceding days have all arrived.
    """
    ensure_checkpoint_dir(spark)
    history_table = f"{out_dir}/delivered_rain"
    alerts_table = f"{out_dir}/scenario_alerts"
    alert_schema = StructType.fromDDL(ALERT_SCHEMA)
    day = F.col("day")
    reading_key = ["day", "lat", "lon"]
    month = F.year(day) * 100 + F.month(day)
    min_rainfall = min(scenario.rainfall for scenario in study.SCENARIOS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = batch_df.withColumn("part", month).checkpoint()
        if not append_to_partitions(new_readings, history_table):
            return

        # A reading affects the rolling sums of the following days, which also need earlier days.
        # Readings are limited to the accepted years, which bounds the broadcast size.
        days = new_readings.select("day").distinct()
        window_start = F.date_sub(day, ANTECEDENT_DAYS)
        window_end = F.date_add(day, ANTECEDENT_DAYS)
        affected_days = days.select(F.explode(F.sequence(day, window_end)).alias("day"))
        window_bounds = days.select(
            F.explode(F.array(window_start, window_end)).alias("day")
        )
        months = [part for (part,) in window_bounds.select(month).distinct().collect()]
        history = read_partitions(spark, history_table, batch_df.schema, months)

        # Few days reach the lowest scenario threshold, and only those need a lookback window.
        lookback_days = F.explode(
            F.sequence(F.date_sub(day, ANTECEDENT_DAYS), day)
        ).alias("day")
        required_keys = (
            history.filter(F.col("rainfall") >= min_rainfall)
            .join(F.broadcast(affected_days), "day", "left_semi")
            .select(lookback_days, "lat", "lon")
            .checkpoint()
        )
        # Round to six decimals to absorb floating-point error in sums exactly at a threshold.
        meets_3d_threshold = F.round("rainfall_3d_cum", 6) >= F.col(
            "level.rainfall_3d_cum"
        )
        candidate_alerts = (
            skew_join(
                history, required_keys, reading_key, "left_semi", required_keys.count()
            )
            .distinct()
            .withColumn("rainfall_3d_cum", antecedent_rainfall())
            .withColumn("level", F.explode(scenario_array()))
            .filter(meets_3d_threshold & (F.col("rainfall") >= F.col("level.rainfall")))
            .select("level.scenario", *reading_key, *RAIN_FEATURES)
        )

        existing_alerts = read_partitions(spark, alerts_table, alert_schema, months)
        new_alerts = candidate_alerts.join(
            existing_alerts.hint("merge"), ["scenario", *reading_key], "left_anti"
        )
        append_to_partitions(
            new_alerts.withColumn("part", month).checkpoint(), alerts_table
        )

    rain_cells = (
        spark.readStream.schema(SCHEMAS["rain_cells"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    (
        extract_daily_readings(rain_cells, rain_year_files(spark, data_dir))
        .drop("year")
        .writeStream.option("checkpointLocation", f"{out_dir}/progress/scenario_alerts")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )
    return read_partitions(spark, alerts_table, alert_schema)


def stream_vegetation_index(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Incrementally update the exact median composite and its NDVI in ``vegetation_index``.

    Scene metadata is read from ``data_dir`` at startup.
    """
    ensure_checkpoint_dir(spark)
    history_table = f"{out_dir}/delivered_pixels"
    table = f"{out_dir}/vegetation_index"
    scenes = spark.read.parquet(f"{data_dir}/scenes.parquet")
    clear_scene_ids = scenes.filter(is_clear_scene()).select("scene_id")
    scene_count = clear_scene_ids.count()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clear_pixels = skew_join(
            batch_df, clear_scene_ids, ["scene_id"], "left_semi", scene_count
        )
        new_pixels = clear_pixels.withColumn("part", pixel_tile_id()).checkpoint()
        tile_history = read_partitions(
            spark,
            history_table,
            batch_df.schema,
            append_to_partitions(new_pixels, history_table),
        )
        affected_keys = new_pixels.select(*PIXEL_KEY).distinct().checkpoint()
        affected_count = affected_keys.count()
        history = prefilter_by_keys(
            tile_history, affected_keys, PIXEL_KEY, affected_count
        )
        composite = build_pixel_composite(history, scenes).drop("red", "nir")
        if affected_count > study.BROADCAST_ROWS:
            composite = composite.join(
                affected_keys.hint("merge"), PIXEL_KEY, "left_semi"
            )
        upsert(composite, batch_id, table, PIXEL_KEY, pixel_tile_id())

    (
        spark.readStream.schema(SCHEMAS["scene_pixels"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .writeStream.option(
            "checkpointLocation", f"{out_dir}/progress/vegetation_index"
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )
    return read_current_rows(
        spark, table, StructType.fromDDL(COMPOSITE_SCHEMA), PIXEL_KEY
    )
