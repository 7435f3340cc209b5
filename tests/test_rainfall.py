import math
from datetime import date
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scarpline.plans import rainfall
from scarpline.plans.rainfall import rain_archive_load
from scarpline.sources.schemas import SCHEMAS
from tests.compare import assert_near_quantile, assert_same_rows, collect_sorted_rows

YEAR_FILE_SCHEMA = "year int, file_id bigint, epoch date, status string"
POINT_SCHEMA = "id int, day date, latitude double, longitude double"


@pytest.fixture
def years(table):
    return table(
        [(2013, 1, date(2013, 1, 1), "ok"), (2025, 2, date(2025, 1, 1), "ok")],
        YEAR_FILE_SCHEMA,
    )


def test_masked_rainfall_is_null_and_fill_values_are_zero(evaluate):
    readings = [None, math.nan, -999.0, 1e20, 0.0, 3.5, 1e10]
    cleaned = evaluate(rainfall.clean_rainfall(F.col("mm")), "mm double", readings)
    assert cleaned == [None, None, 0.0, 0.0, 0.0, 3.5, 1e10]


def test_storm_scenario_antecedent_rainfall_sums_previous_three_days(table, years):
    series_by_file = {
        1: (164, [11.55, 22.74, 46.03, 81.56]),
        2: (255, [116.52, 35.74, 20.93, 109.69]),
    }
    cells = table(
        [
            (file_id, offset, 30.0, 79.0, mm)
            for file_id, (start, depths) in series_by_file.items()
            for offset, mm in enumerate(depths, start)
        ],
        SCHEMAS["rain_cells"],
    )
    storms = [(date(2013, 6, 17), 81.56, 80.32), (date(2025, 9, 16), 109.69, 173.19)]
    columns = ("day", "rainfall", "rainfall_3d_cum")

    points = table(
        [(n, day, 30.1, 79.1) for n, (day, _, _) in enumerate(storms)], POINT_SCHEMA
    )
    grid = rainfall.index_cubes(cells, years)
    enriched = rainfall.with_rain_features(points, ["id"], grid, F.col("day"))
    assert_same_rows(enriched.select(*columns), storms)

    daily_readings = rainfall.extract_daily_readings(cells, years)
    rolling = daily_readings.withColumn(
        "rainfall_3d_cum", rainfall.antecedent_rainfall()
    )
    assert_same_rows(rolling.dropna().select(*columns), storms)


@pytest.mark.parametrize(
    ("ties_up", "halfway"),
    [(False, (1.0, date(2013, 1, 1))), (True, (2.0, date(2013, 1, 3)))],
)
def test_nearest_reading_handles_ties_and_out_of_range_points(
    table, years, ties_up, halfway
):
    readings = [
        (1, offset, lat, 0.0, 1.0) for offset in (0, 2) for lat in (1.0, 2.0, 10.0)
    ]
    points = [
        (0, date(2013, 1, 2), 1.5, 0.0),
        (1, date(2013, 12, 31), 80.0, -170.0),
        (2, date(2013, 1, 1), -80.0, 170.0),
        (3, date(2014, 1, 1), 1.0, 0.0),
    ]
    grid = rainfall.index_cubes(table(readings, SCHEMAS["rain_cells"]), years)
    result = rainfall.with_nearest_reading(
        table(points, POINT_SCHEMA), grid, F.col("day"), ties_up
    )
    assert collect_sorted_rows(
        result.select("id", "cell_lat", "rain_day", "rainfall")
    ) == [
        (0, *halfway, 1.0),
        (1, 10.0, date(2013, 1, 3), 1.0),
        (2, 1.0, date(2013, 1, 1), 1.0),
        (3, None, None, 0.0),
    ]


def test_approximate_rain_quantiles(spark, small_dir):
    wet_readings = (
        rainfall.daily_rain(spark, small_dir).toPandas().query("rainfall > 0")
    )
    by_month = wet_readings.rainfall.groupby(pd.to_datetime(wet_readings.day).dt.month)
    estimates = rainfall.rain_quantiles_approx(spark, small_dir).collect()
    assert {row.month: row.readings for row in estimates} == by_month.size().to_dict()
    for month, _, *quantiles in estimates:
        for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(estimate, by_month.get_group(month), probability)


def test_reloading_a_year_overwrites_only_that_partition(
    spark, data_with, tmp_path, caplog
):
    def write_cubes(depths: list[float]) -> str:
        header = {"variable_name": "rf", "dimension_names": ["t", "lat", "lon"]}
        return data_with(
            rain_files=[
                {
                    "file_id": y,
                    "file_name": f"{y}.nc",
                    "time_units": f"{y}-01-01",
                    **header,
                }
                for y in (2019, 2020)
            ],
            rain_cells=[
                {
                    "file_id": y,
                    "time_offset": offset,
                    "lat": 0.0,
                    "lon": 0.0,
                    "rain_mm": mm,
                }
                for y in (2019, 2020)
                for offset, mm in enumerate(depths)
            ],
        )

    rain_archive_load(spark, write_cubes([1.0, 2.0]), str(tmp_path))
    archive = rain_archive_load(
        spark, write_cubes([9.0]), str(tmp_path), years=(2020, 2020)
    )
    assert collect_sorted_rows(archive.select("year", "rainfall")) == [
        (2019, 1.0),
        (2019, 2.0),
        (2020, 9.0),
    ]
    assert "left out of this load: 2019.nc" in caplog.text
    assert {path.name for path in tmp_path.glob("*/*/year=*")} == {
        "year=2019",
        "year=2020",
    }

    after_empty_load = rain_archive_load(
        spark, write_cubes([]), str(tmp_path), years=(2020, 2020)
    )
    assert collect_sorted_rows(after_empty_load.select("year", "rainfall")) == [
        (2019, 1.0),
        (2019, 2.0),
    ]


def test_axes_are_cached_once_per_input_version(spark, tiny_dir, awkward_dir, tmp_path):
    uncached = collect_sorted_rows(rainfall.point_rain_nearest(spark, tiny_dir))
    for _ in range(2):
        assert (
            collect_sorted_rows(
                rainfall.point_rain_nearest(spark, tiny_dir, str(tmp_path))
            )
            == uncached
        )
        assert len(list(tmp_path.glob("*/axes/write=*"))) == 1
    rainfall.load_rain_grid(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*/axes/write=*"))) == 2


@pytest.mark.parametrize(
    "day", [date(2021, 1, 2), date(2020, 1, 2), date(1999, 6, 1)], ids=str
)
@pytest.mark.parametrize("is_large", [False, True])
def test_deduplicated_lookup_matches_per_point_lookup(table, request, day, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    # The two years have different axes, and each is missing one reading.
    axes = {
        2020: ([30.0, 30.5], [78.0, 79.0]),
        2021: ([29.75, 30.25, 31.0], [78.25, 78.5]),
    }
    readings = [
        (year, offset, lat, lon, offset + lat * 8 + lon * 64)
        for year, (lats, lons) in axes.items()
        for offset, lat, lon in list(product([0, 1, 364, 365], lats, lons))[1:]
    ]
    schema = "file_id bigint, time_offset int, lat double, lon double, rain_mm double"
    cells = table(readings, schema)
    files = table(
        [(year, year, date(year, 1, 1), "ok") for year in axes], YEAR_FILE_SCHEMA
    )
    grid = rainfall.index_cubes(
        cells, files.where(F.col("year").between(day.year - 1, day.year))
    )
    positions = product(range(14), repeat=2)
    points = table(
        [
            (n, 29.5 + row / 8, 77.75 + col / 8)
            for n, (row, col) in enumerate(positions)
        ],
        "id int, latitude double, longitude double",
    )
    expected = rainfall.with_rain_features(points, ["id"], grid, F.lit(day))
    assert collect_sorted_rows(
        rainfall.with_rain_features_for_day(points, grid, F.lit(day))
    ) == collect_sorted_rows(expected)
