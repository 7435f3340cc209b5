"""Tests for reading a single CSV file in parallel splits. All file contents are synthetic."""

import csv
import gzip
from itertools import product

import pytest
from pyspark.sql import functions as F

from scarpline.plans import catalog
from scarpline.sources.csv_files import CSV_EXPORT_OPTIONS, read_csv_text
from tests.compare import assert_same_rows, physical_plan, collect_sorted_rows

UNSPLIT_RANGE_BYTES = 1 << 30


@pytest.mark.parametrize(
    ("line_end", "range_bytes"), [("\r\n", 23), ("\n", 1000), ("\r", 4099)]
)
def test_special_characters_round_trip_across_split_boundaries(
    spark, tmp_path, line_end, range_bytes
):
    alphabet = [
        '"',
        "'",
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "a",
        "😀",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    texts += ['",\n' * 5000, "\n" * 5000, "null", None]
    rows = [(text, str(index), text) for index, text in enumerate(texts)]
    with open(tmp_path / "all.csv", "w", newline="", encoding="utf-8-sig") as file:
        file.write(f'first,,"a.b"{line_end}')
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
            rows[::2]
        )
        file.write(line_end)
        csv.writer(file).writerows(rows[1::2])
        file.write("no,line,end")

    result_df = read_csv_text(spark, str(tmp_path), range_bytes)
    assert result_df.columns == [
        "first",
        "_c1",
        "a.b",
    ] and "Scan csv" not in physical_plan(result_df)
    assert_same_rows(result_df, [*rows, ("no", "line", "end")])


def test_loads_catalog_from_single_file_in_parallel(spark, small_dir, tmp_path):
    reports_df = spark.read.parquet(f"{small_dir}/slide_reports.parquet")
    reports_df.coalesce(1).write.options(**CSV_EXPORT_OPTIONS).csv(f"{tmp_path}/csv")
    assert len(list(tmp_path.glob("csv/*.csv"))) == 1
    loaded_df = catalog.catalog_csv_load(
        spark, f"{tmp_path}/csv", f"{tmp_path}/data", 10_000
    )
    assert len(loaded_df.inputFiles()) == 4
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        reports_df.replace("", None)
    )


def test_unsplittable_files_are_read_whole_alongside_splittable_files(
    spark, tmp_path, caplog
):
    content = "size,note\n" + '1,"two\nlines"\n2\n3,too,many\n' * 40
    (tmp_path / "regular.csv").write_text(content)
    (tmp_path / "small.csv").write_text("size,note\n4,few\n")
    (tmp_path / "stray.csv").write_text(content + '5" pipe,inches\n' + content[10:])
    (tmp_path / "reserved.csv").write_text(content + "6,a\uffffb\n")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(content.encode(), compresslevel=0)
    )
    (tmp_path / "empty.csv").touch()
    result_df = read_csv_text(spark, str(tmp_path), 100)
    assert_same_rows(
        result_df, read_csv_text(spark, str(tmp_path), UNSPLIT_RANGE_BYTES)
    )
    assert result_df.filter(F.col("note") == "two\nlines").count() == 200
    assert "stray.csv does not keep" in caplog.text and "regular" not in caplog.text
