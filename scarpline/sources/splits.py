"""Byte-range splitting for files that Spark would otherwise read in a single task.

Whether a newline ends a CSV record, or a brace ends a GeoJSON feature, depends on all preceding
bytes. The parser state needed to decide is small, though, such as the parity of the quote count.
Tasks first summarize one range each, a prefix sum per file gives the starting state of each range,
and tasks then read from one record boundary to the next.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scarpline.sources.folders import resolve_task_file_system

# The default range size is based on the cluster's parallelism and clamped to these bounds.
SHORTEST_RANGE_BYTES = 1 << 18
LONGEST_RANGE_BYTES = 1 << 24

COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")


def plan_ranges(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> tuple[list[str], DataFrame | None]:
    """Return the files at ``path`` to read unsplit, and the byte ranges of the others, if any.

    Each range has its file's ``path`` and ``size``, and ``start`` and ``stop`` offsets.
    """
    try:
        listing = spark.read.format("binaryFile").load(path).select("path", "length")
    except AnalysisException as error:
        raise FileNotFoundError(f"There are no files at {path}.") from error
    # Empty files appear in inputFiles() but produce no rows.
    sizes = {
        re.sub("^file:/+", "file:/", unquote(file)): 0 for file in listing.inputFiles()
    }
    sizes = dict(sorted((sizes | dict(listing.collect())).items()))
    bytes_per_core = sum(sizes.values()) // spark.sparkContext.defaultParallelism
    range_bytes = range_bytes or max(
        SHORTEST_RANGE_BYTES, min(LONGEST_RANGE_BYTES, bytes_per_core)
    )
    splittable = {
        file: size
        for file, size in sizes.items()
        if size > 2 * range_bytes and not file.endswith(COMPRESSED_SUFFIXES)
    }
    unsplit_files = [file for file in sizes if file not in splittable]
    if not splittable:
        return unsplit_files, None
    files = spark.createDataFrame(
        pa.table({"path": list(splittable), "size": list(splittable.values())})
    )
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = files.withColumn("start", F.explode(starts))
    return unsplit_files, ranges.withColumn(
        "stop", F.least(F.col("start") + range_bytes, "size")
    )


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def map_ranges(ranges: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    """Repartition ``ranges`` and map each row to the batch of columns that ``func`` returns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict(func(**row), arrow_schema)

    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(num_partitions).mapInArrow(map_batches, schema)


def read_range(path: str, start: int, stop: int) -> bytes:
    """Read the bytes from ``start`` up to ``stop`` or the end of the file. Runs on executors."""
    file_system, file_path = resolve_task_file_system(path)
    with file_system.open_input_file(file_path) as stream:
        return stream.read_at(stop - start, start)


def sum_over_preceding_ranges(column: Column | str) -> Column:
    """Return the sum of ``column`` over the preceding ranges of the same file."""
    window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def align_ranges_to_boundaries(ranges: DataFrame) -> DataFrame:
    """Align each range to run from its ``cut`` to the next one or EOF; drop ranges without one."""
    window = Window.partitionBy("path").orderBy("start")
    stop = F.coalesce(F.lead("cut").over(window), "size")
    return ranges.dropna(subset="cut").withColumns(
        {"start": F.col("cut"), "stop": stop}
    )
