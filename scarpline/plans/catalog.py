"""Jobs that load, clean, append to and report on the event catalog.

The catalog contains landslide reports from around the world. Dates are free text, reports may be
duplicated, and corrections reuse an event's id. Jobs do not deduplicate rows unless documented.
"""

import logging
import math
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scarpline import study
from scarpline.functions.dates import parse_event_time
from scarpline.operators.date_formats import UNREADABLE, infer_formats
from scarpline.operators.tallies import ObservedMetrics
from scarpline.sources.csv_files import read_csv_text
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    list_committed_folders,
    next_version_folder,
    new_scratch_path,
)
from scarpline.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (
    "event_date",
    "latitude",
    "longitude",
    "country_name",
    "admin_division_name",
)

# The source catalog and the manually entered events.
CATALOG_TABLES = ("slide_reports", "added_reports")

DATE_FORMAT_SCHEMA = (
    "source string, date_format string, rows bigint, share double, votes bigint"
)


# Loading


def read_catalog_csv(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda reports: reports.checkpoint(),
    range_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into the catalog schema.

    Columns are matched by name. Unknown columns are dropped; missing optional columns and empty
    values become null. ``event_date`` remains a string. Quoted values may span lines, and large
    files are still read in parallel, in splits of ``range_bytes``.

    ``keep`` must materialize and return the data the caller needs, so the files are parsed once.
    Unparseable numbers and timestamps become null; they are counted in the same pass and logged as
    a warning. If ``out_dir`` is set, their raw rows are then written to ``malformed_reports``.
    """
    ensure_checkpoint_dir(spark)
    try:
        raw_df = read_csv_text(spark, csv_path, range_bytes)
    except FileNotFoundError as error:
        raise FileNotFoundError(
            f"The catalog is missing: no CSV files at {csv_path}."
        ) from error
    if missing := [name for name in REQUIRED_COLUMNS if name not in raw_df.columns]:
        raise ValueError(f"{csv_path} lacks the required columns {', '.join(missing)}.")

    names = StructType.fromDDL(SCHEMAS["slide_reports"]).names
    null_cols = {
        name: F.lit(None).cast("string") for name in names if name not in raw_df.columns
    }
    raw_df = raw_df.withColumns(null_cols).select(*names)

    def strip_zero_decimals(name: str) -> Column:
        # Spreadsheets and DataFrame libraries export integer columns with nulls as floats (3.0).
        return F.regexp_replace(name, r"(?<=\d)\.0*\s*$", "")

    def parse_finite_double(name: str) -> Column:
        number = F.col(name).try_cast("double")
        return F.when(F.abs(number) < math.inf, number)

    submitted_at = F.col("submitted_at").try_cast("timestamp_ntz")
    casts = {
        "event_id": strip_zero_decimals("event_id").try_cast("bigint"),
        "latitude": parse_finite_double("latitude"),
        "longitude": parse_finite_double("longitude"),
        "fatality_count": strip_zero_decimals("fatality_count").try_cast("int"),
        "submitted_at": F.coalesce(submitted_at, parse_event_time("submitted_at")),
    }
    is_invalid = {
        name: F.isnotnull(name) & value.isNull()
        for name, value in sorted(casts.items())
    }
    metrics = ObservedMetrics(
        raw_df, {name: F.count_if(cond) for name, cond in is_invalid.items()}
    )
    materialized_df = keep(metrics.rows.withColumns(casts))
    if invalid_counts := {
        name: count for name, count in metrics.totals.items() if count
    }:
        log.warning(
            "Unreadable values in %s became null: %s.", csv_path, invalid_counts
        )
        if out_dir:
            bad_cols = F.array_compact(
                F.array(*(F.when(is_invalid[name], name) for name in casts))
            )
            malformed = raw_df.withColumn("unreadable", bad_cols).filter(
                F.size("unreadable") > 0
            )
            malformed.write.parquet(
                next_version_folder(spark, f"{out_dir}/malformed_reports")
            )
    return materialized_df


def catalog_csv_load(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Load the catalog from CSV files and write it to the typed ``slide_reports`` table.

    ``out_dir`` should be a data directory without a catalog; the job fails if one already exists.
    Even a single large file is read in parallel across the cluster.
    """
    out_dir = out_dir or new_scratch_path(spark)
    table_path = f"{out_dir}/slide_reports.parquet"

    def write_and_reload(reports: DataFrame) -> DataFrame:
        reports.write.parquet(table_path)
        return spark.read.parquet(table_path)

    return read_catalog_csv(spark, csv_path, out_dir, write_and_reload, range_bytes)


def infer_event_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalogs: Sequence[str] = CATALOG_TABLES,
) -> DataFrame:
    """Parse catalogs with unknown, mixed date formats and report each format's share of the rows.

    Supports year-month-day, month-day-year and day-month-year, separated by ``-``, ``/`` or ``.``,
    with an optional time. The day/month order is inferred per catalog by majority vote.

    Writes parsed rows with their ``event_time`` to ``dated_NAME``, the rest to ``undated_NAME``,
    and each format's row count, share and votes to ``date_formats``. Returns every row's
    ``event_time``, ``date_format`` and that format's share of its ``source``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    result_dfs, stats = [], []
    for source in catalogs:
        reports = spark.read.parquet(f"{data_dir}/{source}.parquet")
        formats = infer_formats(reports, "event_date")
        shares, votes = formats.shares, formats.votes
        log.info(
            "Dates in %s: shares %s, votes %s.",
            source,
            shares,
            dict(sorted(votes.items())),
        )
        stats += [
            (source, name, formats.rows[name], shares[name], votes[name])
            for name in shares
        ]

        parsed = formats.read("event_date")
        dated = reports.withColumn("event_time", parsed["event_time"]).dropna(
            subset="event_time"
        )
        dated.write.parquet(next_version_folder(spark, f"{out_dir}/dated_{source}"))
        undated = reports.filter(parsed["event_time"].isNull())
        undated.write.parquet(next_version_folder(spark, f"{out_dir}/undated_{source}"))

        event_id = F.col("event_id") if "event_id" in reports.columns else F.lit(None)
        share_by_format = F.create_map(
            *map(F.lit, chain(*(shares or {UNREADABLE: 0.0}).items()))
        )
        result_dfs.append(
            reports.select(event_id.cast("bigint").alias("event_id"), "event_date")
            .withColumn("reading", parsed)
            .select(
                F.lit(source).alias("source"), "event_id", "event_date", "reading.*"
            )
            .withColumn("format_share", share_by_format[F.col("date_format")])
        )
    stats_df = spark.createDataFrame(stats, DATE_FORMAT_SCHEMA).repartition(1)
    stats_df.write.parquet(next_version_folder(spark, f"{out_dir}/date_formats"))
    return reduce(DataFrame.unionByName, result_dfs)


# Cleaning


def in_study_region(spark: SparkSession) -> Column:
    """Return a predicate for reports in the session's study region. Names must match exactly."""
    country = spark.conf.get(study.COUNTRY_SETTING, study.COUNTRY)
    division = spark.conf.get(study.DIVISION_SETTING, study.DIVISION)
    return (F.col("country_name") == country) & (
        F.col("admin_division_name") == division
    )


def clean_events(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    infer_dates: bool = False,
) -> DataFrame:
    """Return the study region's events that have a parseable date and both coordinates.

    Reads the catalog from the CSV files at ``csv_path`` if given, otherwise from ``data_dir``. With
    ``infer_dates``, date formats are inferred from the whole catalog before filtering by region.
    """
    detail_cols = ["latitude", "longitude", "landslide_trigger", "landslide_size"]

    def prune_and_checkpoint(reports: DataFrame) -> DataFrame:
        input_df = reports if infer_dates else reports.filter(in_study_region(spark))
        return input_df.select(
            "event_id", *REQUIRED_COLUMNS, *detail_cols[2:]
        ).checkpoint()

    if csv_path:
        reports = read_catalog_csv(spark, csv_path, keep=prune_and_checkpoint)
    else:
        reports = spark.read.parquet(f"{data_dir}/slide_reports.parquet")
    if infer_dates:
        event_time = infer_formats(reports, "event_date").read("event_date")[
            "event_time"
        ]
    else:
        event_time = parse_event_time("event_date")
    return (
        reports.filter(in_study_region(spark))
        .select("event_id", event_time.alias("event_time"), *detail_cols)
        .dropna(subset=["event_time", "latitude", "longitude"])
    )


def find_peak_slide_day(spark: SparkSession, data_dir: str) -> date | None:
    """Return the day with the region's most landslides (earliest on ties), or None if no events."""
    counts = (
        clean_events(spark, data_dir)
        .groupBy(F.to_date("event_time").alias("day"))
        .count()
    )
    peak = counts.orderBy(F.desc("count"), "day").first()
    return peak.day if peak else None


def shifted_day(period: tuple[date, date] = study.DEMO_PERIOD) -> Column:
    """Return a deterministic pseudo-random replacement date within ``period`` (end exclusive).

    All versions of an event get the same date. Manually entered events have no id, so they are
    keyed by date and coordinates.
    """
    start, end = period
    event_key = F.coalesce(
        "event_id", F.xxhash64("event_date", "latitude", "longitude")
    )
    seeded_hash = F.xxhash64(F.lit(f"{study.SEED}:shifted day"), event_key)
    return F.date_add(
        F.lit(start), F.pmod(seeded_hash, F.lit((end - start).days)).cast("int")
    )


def shift_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the region's reports random dates that have rainfall data. For demos only."""
    return (
        spark.read.parquet(f"{data_dir}/slide_reports.parquet")
        .filter(in_study_region(spark))
        .select("event_id", "event_date", "latitude", "longitude")
        .withColumn("shifted_day", shifted_day())
    )


# Appending. The stored catalog is the union of all committed writes under ``out_dir/catalog``:
# an initial copy of the input table, followed by one atomic write per append.


def append_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the manually entered events to the stored catalog as is, and return the catalog.

    Not idempotent: every run appends them again. Use ``merge_new_reports`` for safe reruns.
    """
    catalog_dir = f"{out_dir or new_scratch_path(spark)}/catalog"
    reports = spark.read.parquet(f"{data_dir}/slide_reports.parquet")
    entries = spark.read.parquet(f"{data_dir}/added_reports.parquet")
    if not list_committed_folders(spark, catalog_dir):
        reports.write.parquet(next_version_folder(spark, catalog_dir))

    count_before = spark.read.parquet(
        *list_committed_folders(spark, catalog_dir)
    ).count()
    entries.to(reports.schema).write.parquet(next_version_folder(spark, catalog_dir))
    updated_df = spark.read.parquet(*list_committed_folders(spark, catalog_dir))
    log.info("The catalog grew from %d to %d rows.", count_before, updated_df.count())
    return updated_df


def merge_new_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the manually entered events that are not already in the stored catalog.

    Returns each distinct entry with its number of ``copies`` and a ``status``. Entries without a
    parseable date or coordinates are ``rejected`` and written to ``rejected_entries``. Entries that
    match a source report on day, coordinates and title are ``known``; the rest are ``inserted``.
    The job is idempotent: a rerun returns the same statuses and inserts nothing.
    """
    out_dir = out_dir or new_scratch_path(spark)
    reports = spark.read.parquet(f"{data_dir}/slide_reports.parquet")
    entries = spark.read.parquet(f"{data_dir}/added_reports.parquet")

    # A struct join key compares its fields null-safely, so events with a null title still match.
    day = parse_event_time("event_date").cast("date").alias("day")
    join_key = F.struct(day, "latitude", "longitude", "event_title").alias("identity")
    source_keys = (
        reports.select(join_key).distinct().withColumn("is_known", F.lit(True))
    )
    status = (
        F.when(
            F.isnull("identity.day") | F.isnull("latitude") | F.isnull("longitude"),
            "rejected",
        )
        .when(F.col("is_known"), "known")
        .otherwise("inserted")
    )
    outcomes_dir = next_version_folder(spark, f"{out_dir}/entry_outcomes")
    (
        entries.groupBy(*entries.columns)
        .agg(F.count("*").alias("copies"))
        .select("*", join_key)
        .join(source_keys.hint("merge"), "identity", "left")
        .select(*entries.columns, "copies", status.alias("status"))
        .write.parquet(outcomes_dir)
    )
    outcomes = spark.read.parquet(outcomes_dir)
    rejected = outcomes.filter(F.col("status") == "rejected")
    rejected.write.parquet(next_version_folder(spark, f"{out_dir}/rejected_entries"))

    catalog_dir = f"{out_dir}/catalog"
    inserts = outcomes.filter(F.col("status") == "inserted")
    if committed_dirs := list_committed_folders(spark, catalog_dir):
        manual_entries = spark.read.parquet(*committed_dirs).filter(
            F.isnull("event_id")
        )
        existing_keys = manual_entries.select(join_key).distinct()
        inserts = inserts.select("*", join_key).join(
            existing_keys.hint("merge"), "identity", "left_anti"
        )
    else:
        reports.write.parquet(next_version_folder(spark, catalog_dir))
    inserts.to(reports.schema).write.parquet(next_version_folder(spark, catalog_dir))
    log.info(
        "Hand-entered events: %s.", dict(outcomes.groupBy("status").count().collect())
    )
    return outcomes


# Reporting


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable reports and each kind of data quality issue per administrative division."""
    has_valid_date = F.isnotnull("event_time")
    has_coordinates = F.isnotnull("latitude") & F.isnotnull("longitude")
    return (
        spark.read.parquet(f"{data_dir}/slide_reports.parquet")
        .withColumn("event_time", parse_event_time("event_date"))
        .groupBy("country_name", "admin_division_name")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.count_if(F.isnull("event_date")).alias("null_dates"),
            F.count_if(~has_valid_date & F.isnotnull("event_date")).alias(
                "unreadable_dates"
            ),
            F.count_if(~has_coordinates).alias("null_coordinates"),
            F.count_if(has_valid_date & has_coordinates).alias("usable"),
        )
    )


def check_recent_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: tuple[int, int] = study.RECENT_YEARS,
) -> DataFrame:
    """Check that the catalog has events in the years with recent rainfall data, and write them."""
    recent_dir = next_version_folder(
        spark, f"{out_dir or new_scratch_path(spark)}/recent_events"
    )
    (
        spark.read.parquet(f"{data_dir}/slide_reports.parquet")
        .withColumn("event_time", parse_event_time("event_date"))
        .filter(F.year("event_time").between(*years))
        .select("event_id", "event_time", "latitude", "longitude")
        .write.parquet(recent_dir)
    )
    recent = spark.read.parquet(recent_dir)
    count = recent.count()
    if count:
        examples = "\n".join(map(str, recent.orderBy(*recent.columns).take(5)))
        log.info("Found %d events from %d to %d, such as:\n%s", count, *years, examples)
    else:
        log.error(
            "There is no event from %d to %d; check how dates are written.", *years
        )
    return recent.withColumn("recent_events", F.lit(count).cast("bigint"))


def seasonality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Count the region's landslides by month and for the five most frequent triggers.

    Also writes ``region_events`` with year and month columns, and ``event_scatter`` for plotting.
    Reports without a parseable date go to ``undated_reports``; with ``strict_dates``, an
    unparseable date fails the job instead.
    """
    out_dir = out_dir or new_scratch_path(spark)
    reports = (
        spark.read.parquet(f"{data_dir}/slide_reports.parquet")
        .filter(in_study_region(spark))
        .withColumn("event_time", parse_event_time("event_date", strict_dates))
    )
    undated = reports.filter(F.isnull("event_time")).drop("event_time")
    undated.write.parquet(next_version_folder(spark, f"{out_dir}/undated_reports"))

    events_dir = next_version_folder(spark, f"{out_dir}/region_events")
    (
        reports.dropna(subset="event_time")
        .withColumns({"year": F.year("event_time"), "month": F.month("event_time")})
        .write.parquet(events_dir)
    )
    events = spark.read.parquet(events_dir)
    scatter = events.select(
        "longitude", "latitude", "landslide_trigger", "landslide_size"
    )
    scatter.write.parquet(next_version_folder(spark, f"{out_dir}/event_scatter"))

    monthly_counts = (
        events.groupBy(
            F.col("month").alias("position"), F.monthname("event_time").alias("item")
        )
        .agg(F.count("*").alias("events"))
        .select(F.lit("month").alias("section"), "position", "item", "events")
    )
    # Negate counts so an ascending sort puts the most frequent trigger first, with ties by name.
    top_triggers = (
        events.dropna(subset="landslide_trigger")
        .groupBy(F.col("landslide_trigger").alias("item"))
        .agg((-F.count("*")).alias("negated"))
        .orderBy("negated", "item")
        .limit(5)
        .agg(F.sort_array(F.collect_list(F.struct("negated", "item"))).alias("leaders"))
        .select(F.posexplode("leaders").alias("index", "leader"))
        .select(
            F.lit("trigger").alias("section"),
            (F.col("index") + 1).alias("position"),
            "leader.item",
            (-F.col("leader.negated")).alias("events"),
        )
    )
    report_dir = next_version_folder(spark, f"{out_dir}/seasonality")
    monthly_counts.unionByName(top_triggers).write.parquet(report_dir)
    return spark.read.parquet(report_dir)
