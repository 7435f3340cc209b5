"""Tests for GeoJSON FeatureCollection I/O. All documents, valid or malformed, are synthetic."""

import json
import random

import pytest
from scarpline.plans.map_features import geojson_feature_load
from tests.awkward_tables import rectangle
from tests.compare import collect_sorted_rows

SQUARE = rectangle(0.1, 0.2, 1 / 3, 5e-324)
HOLE = rectangle(1, 2, 3, 1e22)


def make_feature_collection(features: list, **json_options) -> str:
    extra_members = {
        "bbox": [0, 1],
        "crs": {"properties": {"name": "]}"}},
        "links": [{"id": -1}, {}],
    }
    return json.dumps(
        {**extra_members, "features": features, "type": "FeatureCollection"},
        **json_options
    )


def feature(number, kind, coordinates, **properties) -> dict:
    geometry = {"coordinates": coordinates, "type": kind}
    return {
        "geometry": geometry,
        "properties": properties,
        "id": number,
        "type": "Feature",
    }


def test_loads_rings_and_points_and_flags_unusable_features(
    spark, tmp_path, out_dir, stored, caplog
):
    features = [
        feature(
            1,
            "Polygon",
            [SQUARE, HOLE],
            ADM1_NAME="Hills",
            ADM2_NAME=None,
            district="Mékā",
        ),
        feature("2", "MultiPolygon", [[], [HOLE, SQUARE], [[]], [SQUARE]]),
        feature(
            3,
            "Point",
            [78.25, 30, 1200],
            layer="wet",
            score=1,
            **{"é": [], "Z.z": False}
        ),
        feature(4, "Point", ["78.25", 30], ADM1_NAME=7, layer={"a": "b"}, score="0.5"),
        feature(5, "Point", [True, 1.0], score=True),
        feature(6, "MultiPolygon", [[], [[]]]),
        feature(7, "Polygon", None),
        feature(8, "LineString", SQUARE),
        {"id": 9, "geometry": {}, "properties": None},
        {"id": "way/10", "geometry": None},
    ]
    input_dir = tmp_path / "survey"
    input_dir.mkdir()
    (input_dir / "one line.json").write_text(
        "\ufeff" + make_feature_collection(features[:3], ensure_ascii=False)
    )
    (input_dir / "many.geojson").write_text(
        make_feature_collection(features[3:], indent=2)
    )

    default_properties = (None, "Unknown", None, None)
    expected = [
        (1, 0, "ring", SQUARE, "Hills", "Mékā", None, None, ["ADM1_NAME", "district"]),
        (2, 1, "ring", HOLE, *default_properties, []),
        (2, 3, "ring", SQUARE, *default_properties, []),
        (
            3,
            0,
            "point",
            [[78.25, 30]],
            *default_properties[:2],
            "wet",
            1.0,
            ["Z.z", "layer", "score", "é"],
        ),
        (4, 0, "empty", None, *default_properties, ["ADM1_NAME", "layer", "score"]),
        (5, 0, "empty", None, *default_properties, ["score"]),
        *(
            (feature_id, 0, "empty", None, *default_properties, [])
            for feature_id in (6, 7)
        ),
        *(
            (feature_id, 0, "other_type", None, *default_properties, [])
            for feature_id in (8, 9)
        ),
        (None, 0, "no_geometry", None, *default_properties, []),
    ]
    loaded_df = geojson_feature_load(spark, str(input_dir), out_dir)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        [("survey", *row) for row in expected]
    )
    assert stored("map_features").filter("usable = 'false'").count() == 7
    assert "{'no_geometry': 1, 'other_type': 2, 'empty': 4}" in caplog.text
