"""Small synthetic versions of all input tables, covering edge cases.

The study area straddles the equator and the prime meridian, so cell indices are negative as well
as positive. All reports, names and malformed strings are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scarpline import study
from scarpline.sources.schemas import SCHEMAS

STUDY_REGION = {"country_name": study.COUNTRY, "admin_division_name": study.DIVISION}
ROWS, COLS = range(-19, 22), range(-23, 20)

EDGE_CASE_DATES = (
    *(
        "07/31/2020 01:05:00 PM",
        "01/01/2021 12:00:00 AM",
        " 2021-01-02  ",
        "2020-12-31 23:59:59",
    ),
    *(
        "2021-03-14 02:30:00",
        "2007-06-01",
        "2019-06-03",
        "2022-06-02",
        "2023-06-01",
        "2026-02-01",
    ),
    *(
        "2021-02-29",
        "31/07/2020 10:00:00 AM",
        "2020-7-31",
        "2020-07-31\n",
        "",
        "soon",
        None,
    ),
)
EDGE_CASE_TEXTS = (
    *(
        'a, "quoted" word',
        "back\\slash\\",
        "two\nlines\r\nand\rmore",
        " padded ",
        "Čaj 山",
    ),
    *("", None),
)


def write_tables(folder: Path, **tables: list[dict]) -> None:
    """Write each input table as a Parquet file; columns missing from a row are null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    reports = _make_slide_reports(rng)
    return {
        "slide_reports": reports,
        "added_reports": _make_added_reports(reports),
        "survey_points": _make_survey_points(rng),
        "field_plots": _make_field_plots(rng),
        **_make_rain_tables(rng),
        **_make_raster_tables(rng),
        **_make_imagery_tables(rng),
        "outlook_cells": _make_outlook_features(rng),
        "districts": _make_districts(),
    }


def _maybe_null(rng: random.Random, value, null_probability: float = 0.1):
    return None if rng.random() < null_probability else value


def _random_location(rng: random.Random) -> dict:
    """Return a point in the study area, or at times an outlier, hotspot or rain cell boundary."""
    uniform_point = (rng.uniform(-0.22, 0.25), rng.uniform(-0.25, 0.22))
    edge_cases = [
        (0.0, 0.0),
        (0.05, 0.0),
        (0.125, -0.125),
        (-0.07, 0.11),
        (89.9, -179.9),
    ]
    return dict(
        zip(("latitude", "longitude"), rng.choice([uniform_point] * 5 + edge_cases))
    )


def _make_slide_reports(rng: random.Random) -> list[dict]:
    other_regions = [
        {**STUDY_REGION, "country_name": name}
        for name in ("orvania", "Orvania ", "", None)
    ]
    reports = [
        {
            "event_id": rng.randrange(45),
            "event_date": raw_date,
            **{
                name: _maybe_null(rng, value)
                for name, value in _random_location(rng).items()
            },
            **rng.choice([STUDY_REGION] * 8 + other_regions),
            "event_title": rng.choice(EDGE_CASE_TEXTS),
            "landslide_trigger": rng.choice([*"abcdeÉ", "A", "a ", "", None]),
            "landslide_size": rng.choice(["small", "large", None]),
            "fatality_count": _maybe_null(rng, rng.randrange(3)),
            "event_description": rng.choice(EDGE_CASE_TEXTS),
            "submitted_at": _maybe_null(
                rng, datetime(2024, 3, 10, 2, 30, 0, rng.randrange(2)), 0.3
            ),
        }
        for raw_date in EDGE_CASE_DATES * 5
    ]
    return reports + reports[:6]


def _make_added_reports(reports: list[dict]) -> list[dict]:
    reformatted = [
        {**report, "event_date": "2020-07-31"}
        for report in reports[:: len(EDGE_CASE_DATES)]
    ]
    new_reports = [{**report, "event_title": "new"} for report in reports[:15]]
    return [*reports[:20], *reformatted, *new_reports, *new_reports[:3], {}, {}]


def _make_survey_points(rng: random.Random) -> list[dict]:
    start_dates = [
        date(2020, 12, 28),
        date(2020, 1, 1),
        *(date(y, 6, 1) for y in range(2017, 2027)),
    ]
    points = [
        {
            "point_id": point_id,
            "event_date": datetime.fromordinal(
                rng.choice(start_dates[:2] * 5 + start_dates).toordinal()
            )
            + timedelta(hours=rng.randrange(240)),
            **_random_location(rng),
            "label": int(rng.random() < 0.3),
            "provider": rng.choice(["north", "North", "", None]),
            "warning_score": rng.choice([0.0, 0.5, 0.5, 1.2, -0.1, None, rng.random()]),
        }
        for point_id in rng.sample(range(-500, 500), 400)
    ]
    single_class = {
        **points[0],
        "point_id": 600,
        "provider": "solo",
        "warning_score": 0.1,
    }
    unscored = {
        **points[1],
        "point_id": 601,
        "provider": "silent",
        "warning_score": None,
    }
    return [*points, single_class, unscored]


def _make_field_plots(rng: random.Random) -> list[dict]:
    def random_measurements() -> dict:
        values = (
            rng.choice([0.0, rng.uniform(-5, 50)]) for _ in study.MEASURED_FEATURES
        )
        return {
            n: _maybe_null(rng, v, 0.05)
            for n, v in zip(study.MEASURED_FEATURES, values)
        }

    return [
        {"plot_id": n, "label": int(n % 4 == 0), **random_measurements()}
        for n in range(-20, 60)
    ]


def _make_rain_tables(rng: random.Random) -> dict[str, list[dict]]:
    dims = ["time", "lat", "lon"]
    regular_coords = (-0.25, 0.0, 0.25)
    sparse_offsets = [0, 2, 212, 362, 364, 365, 367]
    headers = [
        ("g_ind2020.nc", "RAINFALL", dims, "days since 2020-01-01", sparse_offsets),
        ("g_ind2021_b.nc", "RAINFALL", dims, "days since 2021-01-01", range(3)),
        (
            "g_ind2021_a.nc",
            "rf",
            ["T", "Lon", "Lat"],
            " days since  2021-01-05T00",
            range(-5, 3),
        ),
        ("g_ind2007.nc", "RAINFALL", None, "days since 2007-06-01", range(2)),
        (
            "both_2017_2018.nc",
            "Pr",
            dims,
            "days since 2017-06-01",
            [0, 1, 2, 3, 366, 368],
        ),
        (
            "g_ind2019.nc",
            "RAINFALL",
            ["time", "y", None],
            "days since 2019-06-01",
            range(4),
        ),
        ("g_ind2022.nc", "RAINFALL", dims, "days since 2022-02-30", range(2)),
        ("g_ind2023.nc", "rain", dims, "days since 2023-01-01", []),
        ("index_ind2024.nc", " RAIN", dims, "days since 2024-06-01", range(2)),
        ("g_ind2025.nc.tmp", "RAINFALL", dims, "days since 2025-06-01", range(2)),
        ("g_ind2016.nc", None, None, None, range(2)),
    ]
    columns = ("file_name", "variable_name", "dimension_names", "time_units")
    edge_case_values = (None, math.nan, -999.0, 9.9e36, 1e10)
    cells = [
        {
            **{"file_id": file_id, "time_offset": offset, "lat": lat, "lon": lon},
            "rain_mm": rng.choice(
                [*edge_case_values, *[0.0] * 5, *[rng.uniform(0, 250)] * 20]
            ),
        }
        for file_id, offsets in [
            *enumerate(header[-1] for header in headers),
            (99, range(2)),
        ]
        for offset, lat, lon in product(
            offsets,
            regular_coords if file_id != 2 else (-3.0, -0.11, -0.1, 0.0, 0.25),
            regular_coords,
        )
        if rng.random() > 0.03
    ]
    files = [
        {"file_id": n, **dict(zip(columns, header))} for n, header in enumerate(headers)
    ]
    return {"rain_files": files, "rain_cells": cells}


def _make_raster_tables(rng: random.Random) -> dict[str, list[dict]]:
    def elevation_at(row: int, col: int) -> int:
        if col < -15:
            return 5200 if row > 10 else 300
        return round(
            3000 + 2300 * math.sin(row / 6) * math.cos(col / 7) + rng.gauss(0, 30)
        )

    pixels = [
        {
            "pixel_row": row,
            "pixel_col": col,
            "elevation": _maybe_null(rng, elevation_at(row, col), 0.01),
        }
        for row, col in product(ROWS, COLS)
        if rng.random() > 0.01
    ]
    flow_cells = [
        {
            "flow_row": row,
            "flow_col": col,
            "flow_accum": rng.choice([None, 0, -1, *range(1, 30)]),
        }
        for row, col in product(range(-5, 6), repeat=2)
        if rng.random() > 0.05
    ]
    return {"dem_pixels": pixels, "flow_cells": flow_cells}


def _make_imagery_tables(rng: random.Random) -> dict[str, list[dict]]:
    scene_metadata = [
        (datetime(2015, 1, 1), 0.0),
        (datetime(2023, 12, 30, 23, 59, 59), 19.99),
        *((datetime(2019, month, 1), 5.0) for month in (3, 6, 9)),
        (datetime(2023, 12, 31), 1.0),
        (datetime(2014, 12, 31, 23, 59, 59), 1.0),
        (datetime(2020, 1, 1), 20.0),
        (datetime(2020, 1, 1), None),
        (datetime(2020, 1, 1), 1.0),
    ]
    scenes = [
        {
            "scene_id": n,
            "product_name": "made up",
            "acquired_at": acquired_at,
            "cloud_cover": cloud_cover,
        }
        for n, (acquired_at, cloud_cover) in enumerate(scene_metadata)
    ]
    pixels = [
        {
            **{"scene_id": scene_id, "pixel_row": row, "pixel_col": col + 2},
            "sr_b4": _maybe_null(
                rng, rng.choice([65535, 9000, rng.randrange(7000, 12000)])
            ),
            "sr_b5": _maybe_null(rng, rng.randrange(7000, 25000)),
        }
        for scene_id, row, col in product([*range(9), 77], ROWS, COLS)
        if rng.random() < 0.6
    ]
    return {"scenes": scenes, "scene_pixels": pixels + pixels[::9]}


def _make_outlook_features(rng: random.Random) -> list[dict]:
    square_grid = product(range(-11, 12), repeat=2)
    layers = {
        "full": list(product(range(-11, 12), range(-12, 11))),
        "Full": [(r, c) for r, c in square_grid if r != 2 and (r, c) != (9, 9)],
        "a/b=c": list(product(range(-1, 1), range(-1, 2))),
        "": [(0, 0)],
        None: [(0, 0), (1, 1)],
    }
    features = [
        {
            "geometry": {
                "type": "Point",
                "coordinates": [(col + 0.5) / 50, (row + 0.5) / 50],
            },
            "properties": {
                "layer": layer,
                "score": 0.5 + (row + col) / 15 + rng.gauss(0, 0.3),
            },
        }
        for layer, cells in layers.items()
        for row, col in cells + cells[::7]
    ]
    features += [
        {},
        {**features[0], "properties": {"layer": "full"}},
        {**features[0], "properties": {"layer": "unscored"}},
        *(
            {**features[0], "geometry": {"coordinates": c}}
            for c in (None, [], [0.1], [None, 0.1])
        ),
    ]
    return [{"feature_id": n, **feature} for n, feature in enumerate(features)]


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def _make_districts() -> list[dict]:
    def properties_json(**names) -> str:
        return json.dumps({"ADM1_NAME": study.DIVISION, "extra": {"a": [1]}, **names})

    def geometry_json(geom_type: str, coordinates: list) -> str:
        return json.dumps({"coordinates": coordinates, "type": geom_type})

    # The square's edges pass through map cell centres and through hotspot locations.
    square = rectangle(-0.11, -0.07, 0.11, 0.05)
    hole = rectangle(-0.02, -0.02, 0.02, 0.02)
    bow_tie = [
        [-0.2013, -0.1],
        [0.2, 0.1537],
        [0.2, -0.1111],
        [-0.2013, 0.1719],
        [-0.2013, -0.1],
    ]
    polygon = geometry_json("Polygon", [square, hole])
    rows = [
        (properties_json(ADM2_NAME="Mékā", DISTRICT="other"), polygon),
        (properties_json(ADM2_NAME="Same outline"), polygon),
        (
            properties_json(ADM2_NAME=None, DISTRICT="Upper", district="lower"),
            geometry_json("Polygon", [bow_tie]),
        ),
        (
            properties_json(district="Mékā"),
            geometry_json("MultiPolygon", [[square], [], [[]], [hole]]),
        ),
        (
            properties_json(adm2_name="wrong case"),
            geometry_json("MultiPolygon", [[rectangle(5, 5, 6, 6)]]),
        ),
        (properties_json(), geometry_json("Polygon", [rectangle(-1, -1, 1, 1)])),
        *(
            (properties_json(), text)
            for text in (None, "", "[]", "null", polygon[:-1], polygon + " tail")
        ),
        *(
            (properties_json(), geometry_json(geom_type, [square]))
            for geom_type in ("polygon", "MultiLineString")
        ),
        *(
            (properties_json(), geometry_json("Polygon", rings))
            for rings in ([], [[]], None)
        ),
        *(
            (text, polygon)
            for text in (
                None,
                properties_json()[:-1],
                f"[{properties_json()}]",
                properties_json().lower(),
            )
        ),
        (properties_json().replace('"', "'"), polygon),
    ]
    return [
        {"district_id": n, "properties": p, "geometry": g}
        for n, (p, g) in enumerate(rows)
    ]
