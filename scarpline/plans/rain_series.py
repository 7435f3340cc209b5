"""Regrid rainfall files with differing grids into continuous daily time series on a common grid.

Publishers change the grid step and origin over the years and split a year into strips, so a grid
point's history ends with its file. Area-weighted regridding gives each cell a single time series,
which supports rolling sums across year boundaries, extreme value analysis and product comparison.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.rectilinear import (
    COORDINATES,
    area_weighted_means,
    area_weighted_sums,
)
from scarpline.operators.regridding import Grid
from scarpline.operators.skew import repartition_by_hash, task_count
from scarpline.plans.maps import scenario_array
from scarpline.plans.rainfall import antecedent_rainfall, clean_rainfall, daily_rain
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    next_version_folder,
    new_scratch_path,
)
from scarpline.sources.rain_cubes import read_cube_values

# Most files have grid points at multiples of this step, so regridding leaves them unchanged.
DEFAULT_GRID_STEP = 0.25
RAIN_GRID = Grid(DEFAULT_GRID_STEP, -DEFAULT_GRID_STEP / 2, -DEFAULT_GRID_STEP / 2)

# An annual maximum is only meaningful with at least a rainy season's worth of days.
MIN_DAYS = 90

# Rainfall depths within this tolerance are treated as equal, to absorb weighted-mean rounding.
DEPTH_TOLERANCE = 1e-6

# One task can stream a cube slab, but holding the slab's aggregated sums takes several.
TASKS_PER_SLAB = 4


# Series from the rainfall tables


def _compute_daily_means(spark: SparkSession, data_dir: str, grid: Grid) -> DataFrame:
    sums = area_weighted_sums(
        daily_rain(spark, data_dir),
        "year",
        "rainfall",
        grid,
        DEFAULT_GRID_STEP,
        ["day"],
    )
    return area_weighted_means(sums, "rainfall", grid, ["day"])


def _estimate_daily_mean_partitions(
    spark: SparkSession, data_dir: str, grid: Grid
) -> int:
    """Estimate the partition count for daily means, which outnumber readings on a finer grid."""
    num_readings = spark.read.parquet(f"{data_dir}/rain_cells.parquet").count()
    return task_count(spark, num_readings * max(1, DEFAULT_GRID_STEP / grid.step) ** 2)


def regridded_daily_rain(
    spark: SparkSession, data_dir: str, target_grid: Grid = RAIN_GRID
) -> DataFrame:
    """Regrid the yearly files to ``target_grid`` and return daily rainfall and three-day totals.

    ``lat`` and ``lon`` are the cell centre, and ``coverage`` is the fraction of the cell covered
    by unmasked readings. A cell with no such readings has no row for that day, which makes the
    next three totals null.
    """
    means = _compute_daily_means(spark, data_dir, target_grid)
    series = repartition_by_hash(
        means,
        _estimate_daily_mean_partitions(spark, data_dir, target_grid),
        COORDINATES,
    )
    return series.withColumn("rainfall_3d_cum", antecedent_rainfall("deal")).drop(
        "deal"
    )


def scenario_recurrence(
    spark: SparkSession, data_dir: str, target_grid: Grid = RAIN_GRID
) -> DataFrame:
    """Estimate how often each cell reaches the daily rainfall of each mapped scenario.

    ``years`` counts the years with at least 90 days of data for the cell. ``yearly_chance`` is the
    annual exceedance probability under a Gumbel distribution fitted to the mean and variance of
    the annual maxima; its inverse is the return period. It is null unless at least two maxima
    differ. Cells with no qualifying year are retained so that the gap is visible on a map.
    """
    annual_maxima = (
        _compute_daily_means(spark, data_dir, target_grid)
        .groupBy(*COORDINATES, F.year("day"))
        .agg(F.when(F.count("*") >= MIN_DAYS, F.max("rainfall")).alias("maximum"))
    )
    depth = F.col("rainfall")
    stddev = F.stddev_samp("maximum")
    scale = F.when(stddev > DEPTH_TOLERANCE, stddev * math.sqrt(6) / math.pi)
    exceedance_rate = F.exp((F.avg("maximum") - depth) / scale - np.euler_gamma)
    return (
        annual_maxima.select(*COORDINATES, "maximum", F.inline(scenario_array()))
        .groupBy(*COORDINATES, "scenario", "rainfall")
        .agg(
            F.count("maximum").alias("years"),
            F.count_if(F.col("maximum") > depth - DEPTH_TOLERANCE).alias(
                "years_reached"
            ),
            F.avg("maximum").alias("mean_maximum"),
            (-F.expm1(-exceedance_rate)).alias("yearly_chance"),
        )
    )


# Series read directly from the cubes


def in_years(years: tuple[int, int]) -> Column:
    """Return an inclusive year-range predicate on ``day`` that is pushed down to the cube scan."""
    return F.col("day").between(date(years[0], 1, 1), date(years[1], 12, 31))


def _estimate_cube_partitions(cube_values: DataFrame) -> int:
    """Estimate the partition count for summing cube values, which yields about one sum each."""
    return TASKS_PER_SLAB * cube_values.rdd.getNumPartitions()


def compute_cube_sums(cube_values: DataFrame, grid: Grid) -> DataFrame:
    """Compute daily ``area_weighted_sums`` of ``read_cube_values`` rows in a single file scan."""
    ensure_checkpoint_dir(cube_values.sparkSession)
    group_keys = ["cube_id", "day", *COORDINATES]
    daily_totals = (
        repartition_by_hash(
            cube_values, _estimate_cube_partitions(cube_values), group_keys
        )
        .groupBy("deal", *group_keys)
        .agg(F.sum(clean_rainfall(F.col("rain_mm"))).alias("rainfall"))
        .drop("deal")
    )
    return area_weighted_sums(
        daily_totals.checkpoint(),
        "cube_id",
        "rainfall",
        grid,
        DEFAULT_GRID_STEP,
        ["day"],
    )


def daily_rain_from_cubes(
    spark: SparkSession,
    cube_dir: str,
    out_dir: str | None = None,
    target_grid: Grid = RAIN_GRID,
    years: tuple[int, int] = study.RAIN_YEARS,
) -> DataFrame:
    """Merge rainfall cubes on arbitrary grids into a daily ``rain_mosaic``, partitioned by year.

    Only time steps within ``years`` are read, regardless of file names. Unmasked steps are summed
    per day. Where cubes overlap, the result is their area-weighted mean and ``coverage`` exceeds 1.
    Non-cube files and cubes without an epoch are ignored.
    """
    sums = compute_cube_sums(
        read_cube_values(spark, cube_dir, in_years(years)), target_grid
    )
    means = area_weighted_means(sums, "rainfall", target_grid, ["day"]).withColumn(
        "year", F.year("day")
    )
    folder = next_version_folder(
        spark, f"{out_dir or new_scratch_path(spark)}/rain_mosaic"
    )
    means.write.partitionBy("year").parquet(folder)
    return spark.read.schema(means.schema).parquet(folder)


def rain_product_comparison(
    spark: SparkSession, data_dir: str, cube_dir: str, target_grid: Grid = RAIN_GRID
) -> DataFrame:
    """Compare the cubes in ``cube_dir`` with the rainfall tables on a common grid, by year.

    A forest trained on one product and applied to another inherits the bias between them. Counts
    are of (cell, day) pairs. The other metrics cover only pairs present in both products and are
    null if there are none; ``correlation`` is also null if either product is constant over them.
    """
    cube_values = read_cube_values(spark, cube_dir, in_years(study.RAIN_YEARS))
    cube_means = area_weighted_means(
        compute_cube_sums(cube_values, target_grid), "cube_rain", target_grid, ["day"]
    )
    table_means = _compute_daily_means(spark, data_dir, target_grid)
    table_rain = F.col("rainfall")
    cube_rain = F.col("cube_rain")
    diff = cube_rain - table_rain
    matched_rain = [F.when(diff.isNotNull(), rain) for rain in (table_rain, cube_rain)]
    stddevs = [F.stddev_pop(rain) for rain in matched_rain]
    stddev_product = F.when(
        F.least(*stddevs) > DEPTH_TOLERANCE, stddevs[0] * stddevs[1]
    )
    # Each product has at most one row per cell and day, so union + groupBy is a full outer join.
    num_partitions = _estimate_daily_mean_partitions(
        spark, data_dir, target_grid
    ) + _estimate_cube_partitions(cube_values)
    combined = table_means.unionByName(cube_means, allowMissingColumns=True)
    group_keys = ["day", *COORDINATES]
    return (
        repartition_by_hash(combined, num_partitions, group_keys)
        .groupBy("deal", *group_keys)
        .agg(F.max(table_rain).alias("rainfall"), F.max(cube_rain).alias("cube_rain"))
        .groupBy(F.year("day").alias("year"))
        .agg(
            F.count(diff).alias("in_both"),
            F.count_if(cube_rain.isNull()).alias("only_in_tables"),
            F.count_if(table_rain.isNull()).alias("only_in_cubes"),
            F.avg(matched_rain[0]).alias("table_mean"),
            F.avg(matched_rain[1]).alias("cube_mean"),
            F.sqrt(F.avg(diff * diff)).alias("rms_difference"),
            (F.covar_pop(table_rain, cube_rain) / stddev_product).alias("correlation"),
        )
    )
