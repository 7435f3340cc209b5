"""Test catalog job writes, logging and validation. Rows are checked against SQL elsewhere."""

from collections import Counter
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scarpline import study
from scarpline.plans import catalog
from scarpline.sources.csv_files import CSV_EXPORT_OPTIONS
from scarpline.sources.folders import list_committed_folders
from tests.compare import assert_same_rows, collect_sorted_rows

MINIMAL_CSV_SCHEMA = """
    event_date string, latitude double, longitude double, country_name string,
    admin_division_name string"""


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_catalog_round_trips_through_csv(spark, request, tmp_path, folder):
    reports = spark.read.parquet(
        f"{request.getfixturevalue(folder)}/slide_reports.parquet"
    )
    long_text = reports.limit(1).withColumn(
        "event_description", F.repeat(F.lit('",\n\\'), 50_000)
    )
    reports = reports.unionByName(long_text)
    reports.repartition(3).write.options(**CSV_EXPORT_OPTIONS).csv(f"{tmp_path}/csv")

    loaded = catalog.catalog_csv_load(spark, f"{tmp_path}/csv", f"{tmp_path}/data")
    assert loaded.dtypes == reports.dtypes
    assert collect_sorted_rows(loaded) == collect_sorted_rows(reports.replace("", None))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/data/slide_reports.parquet")
    ) == collect_sorted_rows(loaded)


def test_special_characters_round_trip_through_csv(spark, table, tmp_path):
    # Build synthetic strings from the characters that CSV readers treat specially.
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
        "".join(chars) for size in (1, 2, 3) for chars in product(alphabet, repeat=size)
    ]
    reports = table(
        [(text, 1.0, 2.0, text, text) for text in [*texts, "null", "NaN"]],
        MINIMAL_CSV_SCHEMA,
    )
    reports.write.options(**CSV_EXPORT_OPTIONS).csv(f"{tmp_path}/csv")
    loaded = catalog.read_catalog_csv(spark, f"{tmp_path}/csv").select(*reports.columns)
    assert_same_rows(loaded, reports)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        b"longitude,photo,event_date,latitude,admin_division_name,country_name\r\n"
        b'2.5,"a,b",2020-01-01,n/a,Hills,Land\r\n'
    )
    (row,) = catalog.read_catalog_csv(spark, str(path)).collect()
    assert (row.event_id, row.event_date, row.latitude) == (None, "2020-01-01", None)
    assert (row.longitude, row.country_name) == (2.5, "Land")


def test_malformed_csv_values_are_counted_and_quarantined(
    spark, tmp_path, out_dir, stored, caplog
):
    path = tmp_path / "export.csv"
    path.write_text(
        "event_id,latitude,fatality_count,submitted_at,longitude,event_date,"
        "country_name,admin_division_name\n"
        "1,30.5,3.0,07/31/2020 01:05:00 PM,,,,\n"
        "2,30°30'N,2.5,2020-07-31T13:05:00,,,,\n"
        "3,NaN,,soon,,,,\n"
    )
    loaded = catalog.catalog_csv_load(spark, str(path), out_dir)
    submitted_at = datetime(2020, 7, 31, 13, 5)
    assert collect_sorted_rows(
        loaded.select("event_id", "latitude", "fatality_count", "submitted_at")
    ) == [
        (1, 30.5, 3, submitted_at),
        (2, None, None, submitted_at),
        (3, None, None, None),
    ]
    assert "{'fatality_count': 1, 'latitude': 2, 'submitted_at': 1}" in caplog.text
    assert collect_sorted_rows(
        stored("malformed_reports").select("event_id", "latitude", "unreadable")
    ) == [
        ("2", "30°30'N", ["latitude", "fatality_count"]),
        ("3", "NaN", ["latitude", "submitted_at"]),
    ]


def test_missing_csv_or_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        catalog.read_catalog_csv(spark, str(tmp_path))
    (tmp_path / "part.csv").write_text(
        "event_date,latitude,country_name,admin_division_name\n"
    )
    with pytest.raises(ValueError, match="lacks the required columns longitude"):
        catalog.read_catalog_csv(spark, str(tmp_path))


def test_region_is_configurable(spark, data_with, configure):
    report = {"event_date": "2020-01-01", "latitude": 1.0, "longitude": 2.0}
    region = {"country_name": "Elsewhere", "admin_division_name": "Low Vale"}
    data_dir = data_with(slide_reports=[{"event_id": 1, **report, **region}])
    assert catalog.clean_events(spark, data_dir).count() == 0
    configure({study.COUNTRY_SETTING: "Elsewhere", study.DIVISION_SETTING: "Low Vale"})
    assert catalog.clean_events(spark, data_dir).count() == 1


def test_shifted_days_are_uniformly_distributed_over_period(table):
    reports = table(
        [(n if n < 200 else None, "?", float(n), 0.0) for n in range(400)],
        "event_id bigint, event_date string, latitude double, longitude double",
    )
    shifted = reports.select(catalog.shifted_day((date(2020, 2, 27), date(2020, 3, 2))))
    days = [date(2020, 2, 27), date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 1)]
    counts = Counter(day for (day,) in shifted.collect())
    assert counts == pytest.approx(dict.fromkeys(days, 100), abs=35)


def test_date_shift_includes_reports_with_null_fields(spark, awkward_dir):
    shifted = catalog.shift_event_dates(spark, awkward_dir).toPandas()
    assert shifted.shifted_day.between(date(2020, 6, 1), date(2024, 9, 29)).all()
    assert shifted.event_date.isna().any() and shifted.latitude.isna().any()


def test_merge_is_idempotent_and_append_adds_duplicates(
    spark, awkward_dir, out_dir, stored, caplog
):
    def read_catalog_rows() -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(*list_committed_folders(spark, f"{out_dir}/catalog"))
        )

    initial_count = spark.read.parquet(f"{awkward_dir}/slide_reports.parquet").count()
    outcomes = catalog.merge_new_reports(spark, awkward_dir, out_dir)
    status_counts = outcomes.toPandas().status.value_counts()
    merged = read_catalog_rows()
    assert len(merged) == initial_count + status_counts["inserted"]
    assert stored("rejected_entries").count() == status_counts["rejected"]

    assert collect_sorted_rows(
        catalog.merge_new_reports(spark, awkward_dir, out_dir)
    ) == collect_sorted_rows(outcomes)
    assert read_catalog_rows() == merged

    expected_count = (
        len(merged) + spark.read.parquet(f"{awkward_dir}/added_reports.parquet").count()
    )
    assert catalog.append_reports(spark, awkward_dir, out_dir).count() == expected_count
    assert f"from {len(merged)} to {expected_count} rows" in caplog.text


def test_uncommitted_append_is_ignored_on_retry(spark, awkward_dir, out_dir):
    expected = collect_sorted_rows(catalog.append_reports(spark, awkward_dir, out_dir))
    max(Path(out_dir).glob("catalog/*/_SUCCESS")).unlink()
    assert (
        collect_sorted_rows(catalog.append_reports(spark, awkward_dir, out_dir))
        == expected
    )


def test_seasonality_report_writes_all_reports_in_region(
    spark, awkward_dir, out_dir, stored
):
    catalog.seasonality_report(spark, awkward_dir, out_dir)
    reports = spark.read.parquet(f"{awkward_dir}/slide_reports.parquet")
    events = stored("region_events")
    undated = stored("undated_reports")
    assert events.columns == [*reports.columns, "event_time", "year", "month"]
    region_reports = reports.where(reports.country_name == study.COUNTRY)
    assert_same_rows(
        events.select(*reports.columns).unionByName(undated), region_reports
    )
    assert stored("event_scatter").count() == events.count()
    with pytest.raises(PySparkException, match="Unreadable date"):
        catalog.seasonality_report(spark, awkward_dir, out_dir, strict_dates=True)
