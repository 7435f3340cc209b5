"""Tests for rainfall on a common grid. All input files, including the corrupt one, are synthetic."""

import math
import os
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from scarpline.plans import rain_series
from scarpline.plans.rain_series import daily_rain_from_cubes
from scarpline.plans.rainfall import daily_rain
from scarpline.streaming.cube_arrivals import stream_rain_mosaic
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.netcdf_files import encode


def write_yearly_files(data_with, readings: list[tuple]) -> str:
    """Write (year, zero-based day of year, lat, lon, depth) readings and return the data directory."""
    header = {"variable_name": "rain", "dimension_names": ["time", "lat", "lon"]}
    files = [
        header
        | {"file_id": y, "file_name": f"{y}.nc", "time_units": f"days since {y}-01-01"}
        for y in {reading[0] for reading in readings}
    ]
    columns = ("file_id", "time_offset", "lat", "lon", "rain_mm")
    return data_with(
        rain_files=files, rain_cells=[dict(zip(columns, row)) for row in readings]
    )


def test_antecedent_rainfall_is_summed_across_grid_change(spark, data_with):
    old_grid = [(2018, day, 30.0, 78.0, 10.0) for day in (362, 363, 364)]
    shifted_grid = [(2019, 0, 30.0, 77.875, 2.0), (2019, 0, 30.0, 78.125, 6.0)]
    result = rain_series.regridded_daily_rain(
        spark, write_yearly_files(data_with, old_grid + shifted_grid)
    )
    new_year = date(2019, 1, 1)
    assert_same_rows(
        collect_sorted_rows(result)[3:],
        [
            (new_year, 30.0, 77.75, 2.0, 0.5, None),
            (new_year, 30.0, 78.0, 4.0, 1.0, 30.0),
            (new_year, 30.0, 78.25, 6.0, 0.5, None),
        ],
    )


def test_recurrence_matches_hand_computed_values(spark, data_with):
    seasons = {
        2018: (90, 140.0),
        2019: (90, 150.0),
        2020: (90, 160.0),
        2021: (89, 900.0),
    }
    readings = [
        (year, day, 30.0, lon, 0.0 if day else peak_mm)
        for year, (days, annual_max) in seasons.items()
        for day, (lon, peak_mm) in product(
            range(days), [(78.0, annual_max), (78.25, 5.0)]
        )
    ]
    result = rain_series.scenario_recurrence(
        spark, write_yearly_files(data_with, readings)
    )
    constant_cell, varying_cell = (
        row for row in collect_sorted_rows(result) if row[2] == "monsoon"
    )
    assert constant_cell == (30.0, 78.25, "monsoon", 150.0, 3, 0, 5.0, None)
    # For any Gumbel distribution, the mean annual maximum has a return period of 2.33 years.
    assert varying_cell[4:7] == (3, 2, 150.0) and 1 / varying_cell[7] == pytest.approx(
        2.3276, abs=1e-4
    )
