"""Incremental updates to the daily rainfall mosaic as NetCDF cubes arrive in a folder.

Spark's file source tracks which files have been processed, and only file names are streamed. The
cube source then reads the values in slabs, so even a single large cube is read in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.rectilinear import area_weighted_means
from scarpline.operators.regridding import Grid
from scarpline.plans.rain_series import RAIN_GRID, compute_cube_sums, in_years
from scarpline.sources.folders import list_committed_folders, next_version_folder
from scarpline.sources.rain_cubes import read_cube_values
from scarpline.streaming.deliveries import AVAILABLE_NOW_TRIGGER, MAX_FILES_PER_TRIGGER

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
SUM_SCHEMA = "day date, cell_row bigint, cell_col bigint, total double, coverage double, year int"

# Downloads keep the provider's modification time, and by default Spark ignores files more than a
# week older than the latest one.
MAX_FILE_AGE = "36500d"


def stream_rain_mosaic(
    spark: SparkSession,
    cube_dir: str,
    out_dir: str,
    target_grid: Grid = RAIN_GRID,
    years: tuple[int, int] = study.RAIN_YEARS,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Add each incoming rainfall cube to the daily mosaic of ``daily_rain_from_cubes``.

    Each micro-batch writes the area-weighted sums of its own cubes, partitioned by year, without
    reading earlier output. Sums are order-independent, so a strip that arrives years late needs no
    state. A replayed batch is skipped if it is already committed. Each combination of grid and year
    range has its own table and checkpoint.

    Each file name is processed only once, so copy a file to a name that does not end in ``.nc`` and
    then rename it.
    """
    table_name = f"rain_sums_{target_grid.label}_{years[0]}_{years[1]}"
    table = f"{out_dir}/{table_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_names = [file_name for (file_name,) in batch_df.collect()]
        batch_path = f"{table}/batch={batch_id}"
        if not list_committed_folders(spark, batch_path):
            values = read_cube_values(
                spark, cube_dir, in_years(years), only_files=file_names
            )
            sums = compute_cube_sums(values, target_grid).withColumn(
                "year", F.year("day")
            )
            sums.write.partitionBy("year").parquet(
                next_version_folder(spark, batch_path)
            )

    (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(cube_dir)
        .select(F.substring_index("path", "/", -1))
        .writeStream.option("checkpointLocation", f"{out_dir}/progress/{table_name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )
    folders = list_committed_folders(spark, f"{table}/batch=*")
    reader = spark.read.option("basePath", table) if folders else spark.read
    sums = reader.schema(SUM_SCHEMA).parquet(*folders)
    means = area_weighted_means(sums, "rainfall", target_grid, ["year", "day"])
    return means.select(*means.columns[1:], "year")
