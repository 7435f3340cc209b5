"""Zonal statistics for terrain and risk by district, with cells weighted by overlap area.

Assigning cells by their centre can miss districts smaller than a cell, and allocates each boundary
cell entirely to one district. Area weighting splits boundary cells between neighbours and excludes
polygon holes, so the overlap areas sum to the district's area on any grid.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scarpline.operators.coverage import rasterise_polygons
from scarpline.operators.regridding import Grid
from scarpline.operators.skew import skew_join
from scarpline.plans.common_grid import MAP_GRID
from scarpline.plans.districts import polygon_rings, region_districts
from scarpline.plans.terrain import PIXEL_GRID, load_slope_pixels
from scarpline.plans.zonation import risk_zones
from scarpline.sources.folders import ensure_checkpoint_dir
from scarpline.study import FINE_ZONING, KM_PER_DEGREE, MAP_CELL_KEY, PIXEL_KEY


def _aggregate_by_district(
    districts: DataFrame,
    grid: Grid,
    key_cols: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rasterise each ``outline``, apply ``summarise`` to the cells and join back to the districts.

    Each cell carries its overlap area as ``area_km2``. Duplicate outlines are processed only once.
    """
    ensure_checkpoint_dir(districts.sparkSession)
    rings = polygon_rings(districts.select("outline", "geometry").distinct())
    cells = rasterise_polygons(rings, ["outline"], grid).toDF(
        "outline", *key_cols, "coverage"
    )
    area = F.col("coverage") * float(grid.step * KM_PER_DEGREE) ** 2
    summary = summarise(
        cells.select("outline", *key_cols, area.alias("area_km2"))
    ).checkpoint()
    district_attrs = districts.drop("geometry")
    return skew_join(
        district_attrs, summary, ["outline"], "inner", summary.count()
    ).drop("outline")


def _area_weighted_mean(value: Column) -> Column:
    """Return the area-weighted mean, ignoring nulls. For a boolean, this is the fraction true."""
    area = F.when(value.isNotNull(), F.col("area_km2"))
    return F.sum(area * value.cast("double")) / F.sum(area)


def district_terrain_summary(
    spark: SparkSession, data_dir: str, districts_geojson: str | None = None
) -> DataFrame:
    """Compute each district's area, mean elevation and slope, and the fractions the maps mask.

    ``mapped_share`` is the fraction with elevation data. The other statistics cover only the area
    where their band is non-null, and are null if there is none. Zero-area districts are omitted.
    """
    elevation = F.col("elevation")
    slope = F.col("slope")

    def summarise(cells: DataFrame) -> DataFrame:
        return (
            cells.join(
                load_slope_pixels(spark, data_dir).hint("merge"), PIXEL_KEY, "left"
            )
            .groupBy("outline")
            .agg(
                F.sum("area_km2").alias("area_km2"),
                _area_weighted_mean(elevation.isNotNull()).alias("mapped_share"),
                _area_weighted_mean(elevation).alias("mean_elevation"),
                _area_weighted_mean(slope).alias("mean_slope"),
                _area_weighted_mean(slope < FINE_ZONING.min_slope).alias("flat_share"),
                _area_weighted_mean(elevation > FINE_ZONING.max_elevation).alias(
                    "alpine_share"
                ),
            )
        )

    districts = region_districts(spark, data_dir, districts_geojson)
    return _aggregate_by_district(districts, PIXEL_GRID, PIXEL_KEY, summarise)


def district_risk_areas(
    spark: SparkSession, data_dir: str, districts_geojson: str | None = None
) -> DataFrame:
    """Compute the area in square kilometres per district, map layer and risk class.

    ``share`` is relative to the part of the district that the layer covers.
    """

    def summarise(cells: DataFrame) -> DataFrame:
        mapped_area = F.sum("area_km2").over(Window.partitionBy("outline", "layer"))
        return (
            cells.join(risk_zones(spark, data_dir).hint("merge"), MAP_CELL_KEY)
            .groupBy("outline", "layer", "risk_class")
            .agg(
                F.sum("area_km2").alias("area_km2"),
                _area_weighted_mean(F.col("probability")).alias("mean_probability"),
            )
            .withColumn("share", F.col("area_km2") / mapped_area)
        )

    districts = region_districts(spark, data_dir, districts_geojson)
    return _aggregate_by_district(districts, MAP_GRID, MAP_CELL_KEY, summarise)
