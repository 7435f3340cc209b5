"""Nearest-neighbour queries for survey points and landslide sites, with no fixed search radius.

Both queries deduplicate reports by coordinates: a default coordinate with thousands of reports is
a single site, identified by its smallest ``event_id``, with the report count in ``events``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline.operators.nearest import COORDINATE_COLUMNS, find_k_nearest_sites
from scarpline.operators.skew import skew_join
from scarpline.plans.catalog import clean_events
from scarpline.sources.folders import ensure_checkpoint_dir
from scarpline.study import BUFFER_DEGREES

NUM_NEIGHBOURS = 5


def _load_landslide_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return (
        clean_events(spark, data_dir)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("event_id").alias("event_id"), F.count("*").alias("events"))
        .select("event_id", *COORDINATE_COLUMNS, "events")
        .checkpoint()
    )


def nearest_slides_ranked(
    spark: SparkSession, data_dir: str, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Rank each survey point's nearest landslide sites, to tell isolated slides from clusters.

    Distance ties are broken by the smaller id, then the smaller coordinates. A point has fewer
    than ``neighbours`` rows only if the region has fewer sites than that.
    """
    points = spark.read.parquet(f"{data_dir}/survey_points.parquet").select(
        "point_id", *COORDINATE_COLUMNS
    )
    nearest_sites = find_k_nearest_sites(
        points, _load_landslide_sites(spark, data_dir), neighbours
    )
    return skew_join(
        points, nearest_sites, COORDINATE_COLUMNS, "inner", points.count() * neighbours
    ).select(
        "point_id",
        "rank",
        "site.event_id",
        F.col("site.latitude").alias("event_latitude"),
        F.col("site.longitude").alias("event_longitude"),
        "site.events",
        F.col("distance").alias("distance_deg"),
    )


def slide_spacing(
    spark: SparkSession, data_dir: str, buffer: float = BUFFER_DEGREES
) -> DataFrame:
    """Compute the distance from each landslide site to its nearest neighbour.

    Useful for choosing a buffer and detecting outlier coordinates. A site ``is_isolated`` if no
    other site is closer than ``buffer``. If there is only one site, its neighbour columns are null.
    """
    sites = _load_landslide_sites(spark, data_dir)
    is_other_site = F.struct("site.latitude", "site.longitude") != F.struct(
        *COORDINATE_COLUMNS
    )
    nearest_sites = (
        find_k_nearest_sites(sites, sites, 2)
        .filter(is_other_site)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.min_by("site.event_id", "rank").alias("neighbour_id"),
            F.min("distance").alias("distance_deg"),
        )
    )
    is_isolated = F.coalesce(F.col("distance_deg") >= buffer, F.lit(True))
    return sites.join(
        nearest_sites.hint("merge"), COORDINATE_COLUMNS, "left"
    ).withColumn("is_isolated", is_isolated)
