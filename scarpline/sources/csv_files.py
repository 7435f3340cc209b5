"""Parallel CSV reader that can split a single file, even if quoted values span multiple lines.

In RFC 4180 a quote opens a value, closes it or is escaped by doubling. A newline therefore ends a
record if and only if the number of preceding quotes is even. Tasks use this quote parity to find
record boundaries in large files, and Spark's CSV parser then parses each record. The first pass
also validates the position of every quote. Non-compliant files and small files fall back to Spark's
built-in reader.
"""

import csv
import logging

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scarpline.sources.folders import ensure_checkpoint_dir
from scarpline.sources.splits import (
    align_ranges_to_boundaries,
    escape_glob_paths,
    map_ranges,
    plan_ranges,
    read_range,
    sum_over_preceding_ranges,
)

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, there is no other escape, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Bytes allowed before an opening quote or after a closing quote.
QUOTE_ADJACENT_BYTES = list(b',"\r\n')

# from_csv treats this character as a line separator.
PARSER_RESERVED_BYTES = "\uffff".encode()

RANGE_SCAN_SCHEMA = """
    path string, size bigint, start bigint, quotes bigint, cuts array<bigint>,
    regular array<boolean>"""


def _find_quotes_and_newlines(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quote offsets, the newline offsets and the quote parity at each newline."""
    quotes = np.flatnonzero(data == ord('"'))
    newlines = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    return quotes, newlines, np.searchsorted(quotes, newlines) % 2


def _scan_range(
    columns: list[str], path: str, size: int, start: int, stop: int
) -> dict:
    """Count the quotes in a byte range and, for both starting parities, find its first record
    boundary and validate its quoting. A file's first range must also match the expected header.
    """
    prefix = b"" if start else b"\n"
    padded = prefix + read_range(path, max(start - 1, 0), stop + 2) + b"\n"
    data = np.frombuffer(padded, np.uint8)
    quotes, newlines, parities = _find_quotes_and_newlines(data[1 : 1 + stop - start])
    can_open, can_close = (
        np.isin(data[quotes + shift], QUOTE_ADJACENT_BYTES) for shift in (0, 2)
    )
    boundaries = [
        next(iter(start + newlines[parities == parity][:1]), None) for parity in (0, 1)
    ]

    is_parsable = PARSER_RESERVED_BYTES not in padded
    if start == 0:
        header = padded[1 : 1 + (boundaries[0] or 0)].decode("utf-8-sig", "replace")
        names = next(
            csv.reader(header[: csv.field_size_limit()].splitlines(keepends=True)), []
        )
        is_parsable &= [name or f"_c{i}" for i, name in enumerate(names)] == columns
    valid_by_parity = [
        bool(
            is_parsable
            and can_open[parity::2].all()
            and can_close[1 - parity :: 2].all()
        )
        for parity in (0, 1)
    ]
    stats = {"quotes": len(quotes), "cuts": boundaries, "regular": valid_by_parity}
    return {
        name: [value]
        for name, value in dict(stats, path=path, size=size, start=start).items()
    }


def _read_records(path: str, start: int, stop: int) -> dict:
    """Read the records between two boundaries, dropping line terminators and empty lines."""
    content = read_range(path, start, stop)
    _, newlines, parities = _find_quotes_and_newlines(np.frombuffer(content, np.uint8))
    ends = newlines[parities == 0]
    offsets = np.concatenate(
        [[0], np.column_stack([ends, ends + 1]).ravel(), [len(content)]]
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    records_and_terminators = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    )
    return {
        "record": records_and_terminators.take(
            2 * np.flatnonzero(np.diff(offsets)[::2])
        )
    }


def read_csv_text(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, with all columns as strings.

    Empty values become null. Uncompressed files larger than twice ``range_bytes`` are split across
    tasks. The default range size is derived from the input size and the cluster's parallelism.
    """
    reader = spark.read.options(multiLine=True, enforceSchema=False, **CSV_OPTIONS)
    try:
        unsplit_df = reader.csv(path)
    except AnalysisException as error:
        raise FileNotFoundError(f"There are no CSV files at {path}.") from error
    # Spark generates names for unnamed columns, such as a DataFrame index, and those names then
    # fail its own header validation.
    if any(name == f"_c{i}" for i, name in enumerate(unsplit_df.columns)):
        unsplit_df = (
            reader.option("enforceSchema", True).schema(unsplit_df.schema).csv(path)
        )
    unsplit_files, ranges = plan_ranges(spark, path, range_bytes)
    if ranges is None:
        return unsplit_df

    ensure_checkpoint_dir(spark)
    columns, parity = unsplit_df.columns, F.col("odd")
    scanned_ranges = (
        map_ranges(
            ranges, lambda **kwargs: _scan_range(columns, **kwargs), RANGE_SCAN_SCHEMA
        )
        .withColumn("odd", (sum_over_preceding_ranges("quotes") % 2).cast("int"))
        .withColumn("cut", F.get("cuts", parity))
        .withColumn(
            "regular",
            F.bool_and(F.get("regular", parity)).over(Window.partitionBy("path")),
        )
        .checkpoint()
    )
    for (file,) in (
        scanned_ranges.filter("start = 0 AND NOT regular").select("path").collect()
    ):
        log.warning(
            "%s does not keep to RFC 4180 and the header, so one task reads it.", file
        )
        unsplit_files.append(file)

    splits = align_ranges_to_boundaries(scanned_ranges.filter(F.col("regular"))).select(
        "path", "start", "stop"
    )
    record_schema = ", ".join(f"field_{i} string" for i in range(len(columns)))
    options = {
        name: str(value) for name, value in CSV_OPTIONS.items() if name != "header"
    }
    split_df = (
        map_ranges(splits, _read_records, "record binary")
        .select(
            F.from_csv(F.col("record").cast("string"), record_schema, options).alias(
                "values"
            )
        )
        .select("values.*")
        .toDF(*columns)
    )
    if not unsplit_files:
        return split_df
    return split_df.union(
        reader.schema(unsplit_df.schema).csv(escape_glob_paths(unsplit_files))
    )


def read_csv_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema``, matched by name. Values that cannot be cast become null."""
    raw_df = read_csv_text(spark, path)
    target_schema = StructType.fromDDL(schema)
    if missing := [name for name in target_schema.names if name not in raw_df.columns]:
        raise ValueError(f"{path} lacks the required columns {', '.join(missing)}.")
    return raw_df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in target_schema)
    )
