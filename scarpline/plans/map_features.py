"""Load boundaries and map samples from GeoJSON with arbitrary geometry types and properties."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline.functions.variants import member, number_at, text_at, with_elements
from scarpline.operators.tallies import ObservedMetrics
from scarpline.plans.districts import DIVISION_KEY, NAME_KEYS, UNNAMED
from scarpline.sources.folders import next_version_folder, new_scratch_path
from scarpline.sources.geojson import read_feature_collections

log = logging.getLogger(__name__)

USABLE_STATUSES = ("ring", "point")
UNUSABLE_STATUSES = ("no_geometry", "other_type", "empty")


def _outer_ring(polygon: Column) -> Column:
    return F.try_variant_get(polygon, "$[0]", "array<array<double>>")


def flatten_features(features: DataFrame) -> DataFrame:
    """Flatten the VARIANT ``feature`` column into typed columns, with one row per outer ring.

    A feature without rings yields a single row. Rows with ``status`` ``ring`` or ``point`` have
    ``vertices``. The other statuses are ``no_geometry``, ``other_type`` (lines and collections)
    and ``empty``. Missing or mistyped properties are null. ``property_keys`` lists the keys of
    all non-null properties.
    """
    properties = F.try_variant_get("feature", "$.properties", "map<string, variant>")
    keys = F.map_keys(
        F.map_filter(properties, lambda _, value: ~F.is_variant_null(value))
    )
    name_candidates = [text_at("feature", f"$.properties.{key}") for key in NAME_KEYS]
    property_cols = {
        "division": text_at("feature", f"$.properties.{DIVISION_KEY}"),
        "name": F.coalesce(*name_candidates, F.lit(UNNAMED)),
        "layer": text_at("feature", "$.properties.layer"),
        "score": number_at("feature", "$.properties.score"),
        "property_keys": F.sort_array(F.coalesce(keys, F.array())),
    }
    passthrough_cols = [*features.drop("feature").columns, "feature_id"]
    parsed = features.withColumns(
        {
            **property_cols,
            "feature_id": F.try_variant_get("feature", "$.id", "string").try_cast(
                "bigint"
            ),
            "has_geometry": member("feature", "$.geometry").isNotNull(),
            "kind": text_at("feature", "$.geometry.type"),
            "coordinates": member("feature", "$.geometry.coordinates"),
        }
    ).drop("feature")

    geom_type = F.col("kind")
    coordinates = F.col("coordinates")
    position = F.array(number_at(coordinates, "$[0]"), number_at(coordinates, "$[1]"))
    is_point = (geom_type == "Point") & F.forall(position, F.isnotnull)
    polygons = F.when(
        geom_type == "MultiPolygon", coordinates.try_cast("array<variant>")
    )
    has_rings = F.exists(polygons, lambda polygon: F.size(_outer_ring(polygon)) > 0)
    geometries = parsed.withColumns(
        {
            "point": F.when(is_point, F.array(position)),
            "ring": F.when(geom_type == "Polygon", _outer_ring(coordinates)),
            "polygon": F.when(has_rings, coordinates),
        }
    ).drop("coordinates")

    is_ring = F.size("ring") > 0
    status = (
        F.when(is_ring, "ring")
        .when(~F.col("has_geometry"), "no_geometry")
        .when(
            ~geom_type.isin("Point", "Polygon", "MultiPolygon").eqNullSafe(True),
            "other_type",
        )
        .when(F.isnotnull("point"), "point")
        .otherwise("empty")
    )
    return (
        with_elements(geometries, "polygon", "ring_no", outer=True)
        .withColumn("ring", F.coalesce("ring", _outer_ring(F.col("polygon"))))
        .filter(F.isnull("ring_no") | is_ring)
        .select(
            *passthrough_cols,
            F.coalesce("ring_no", F.lit(0)).alias("ring_no"),
            status.alias("status"),
            F.when(is_ring, F.col("ring")).otherwise(F.col("point")).alias("vertices"),
            *property_cols,
        )
    )


def geojson_feature_load(
    spark: SparkSession, geojson_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load rings and points from GeoJSON FeatureCollections and report unusable features.

    ``geojson_path`` is a file, directory or glob pattern. A feature's ``source`` is the name of
    its document's parent directory. ``map_features`` is partitioned by ``usable``, and unusable
    rows keep their status. ``geojson_documents`` records which documents were valid.
    """
    out_dir = out_dir or new_scratch_path(spark)
    features, documents = read_feature_collections(spark, geojson_path)
    documents.write.parquet(next_version_folder(spark, f"{out_dir}/geojson_documents"))

    source = F.element_at(F.split("path", "/"), -2).alias("source")
    flattened = flatten_features(features.select(source, "feature"))
    status = F.col("status")
    statuses = (*USABLE_STATUSES, *UNUSABLE_STATUSES)
    metrics = ObservedMetrics(
        flattened, {name: F.count_if(status == name) for name in statuses}
    )
    folder = next_version_folder(spark, f"{out_dir}/map_features")
    flagged = metrics.rows.withColumn("usable", status.isin(*USABLE_STATUSES))
    flagged.write.partitionBy("usable").parquet(folder)

    log.info("Loaded %(ring)d rings and %(point)d points.", metrics.totals)
    if unusable := {
        name: metrics.totals[name] for name in UNUSABLE_STATUSES if metrics.totals[name]
    }:
        log.warning("Set aside the features without a ring or point: %s.", unusable)
    return (
        spark.read.schema(flattened.schema).parquet(folder).select(*flattened.columns)
    )
