import json
import struct
import zlib
from itertools import product
from pathlib import Path
from threading import Barrier

import numpy as np
import pandas as pd
import pytest

from scarpline import study
from scarpline.plans import maps, rainfall
from scarpline.plans.features import build_feature_table
from scarpline.plans.forest import ForestSettings, train_and_evaluate
from scarpline.plans.rainfall import storm_scenarios
from scarpline.plans.terrain import terrain_grid
from scarpline.sources.folders import list_committed_folders, next_version_folder
from tests.awkward_tables import STUDY_REGION, rectangle
from tests.brute_force import gaussian_blur
from tests.compare import assert_same_rows, physical_plan, collect_sorted_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=8, groves=2, max_depth=5)
COLOURED_CELL_SCHEMA = "layer string, map_row bigint, map_col bigint, red double, green double, blue double"
RING_SCHEMA = "outline string, ring_no int, ring array<array<double>>"


def assert_valid_zonation(
    cells: pd.DataFrame, zoning: study.Zoning, reach: int, names=None
) -> None:
    """Assert that each map equals its raw probabilities after smoothing, masking and classification."""
    assert set(cells.scenario) == (
        names or {scenario.name for scenario in study.SCENARIOS}
    )
    for _, layer in cells.groupby("scenario"):
        layer = layer.set_index(list(layer.columns[1:3]))
        raw = layer.raw_probability.unstack().sort_index().sort_index(axis=1)
        raw.iloc[:, :] = gaussian_blur(raw.to_numpy(), zoning.sigma, reach)
        expected = raw.stack().reindex(layer.index).mask(layer.slope < 5, 0)
        if zoning.max_elevation:
            expected = expected.mask(layer.elevation > 5000)
        np.testing.assert_allclose(layer.probability, expected, atol=1e-12)
        names = np.array(list(study.RISK_COLOURS))[
            np.digitize(expected.fillna(0), zoning.edges)
        ]
        assert list(layer.risk_class) == list(
            np.where(expected.isna(), "Masked", names)
        )


def test_scenario_maps(spark, awkward_dir, out_dir, stored, as_if_large):
    zones = maps.scenario_risk_maps(
        spark, awkward_dir, out_dir, settings=SMALL_FOREST_SETTINGS
    )
    assert_valid_zonation(zones.toPandas(), study.FINE_ZONING, reach=6)
    raw = maps.scenario_probabilities(spark, awkward_dir, SMALL_FOREST_SETTINGS)
    assert collect_sorted_rows(zones.select(*raw.columns)) == collect_sorted_rows(raw)
    assert stored("map_hillshade").count() * 3 == zones.count()
    assert stored("district_outlines").count() > stored("district_labels").count() > 0


def test_maps_heaviest_storm_per_year(spark, tiny_dir, out_dir, stored):
    zones = maps.storm_risk_maps(
        spark, tiny_dir, out_dir, settings=SMALL_FOREST_SETTINGS
    )
    storms = storm_scenarios(spark, tiny_dir).select("year", *study.RAIN_FEATURES)
    assert_same_rows(zones.select(*storms.columns).distinct(), storms)
    cells = zones.withColumnRenamed("year", "scenario").toPandas()
    assert_valid_zonation(
        cells, study.FINE_ZONING, reach=6, names={row.year for row in storms.collect()}
    )
    assert set(cells.groupby("scenario").size()) == {stored("map_hillshade").count()}


def test_maps_over_a_thousand_storms(spark, tiny_dir, table):
    forest = maps.train_or_load_forest(
        spark, tiny_dir, "unused", False, SMALL_FOREST_SETTINGS
    )
    grid = terrain_grid(spark, tiny_dir, stride=12)
    storms = [(f"{i:04d}", i / 5, 400.0 - i % 400) for i in range(1001)]
    storms_df = table(
        storms, "scenario string, rainfall double, rainfall_3d_cum double"
    )
    zones = maps.build_scenario_zones(grid, forest, study.FINE_ZONING, storms_df)
    assert "NestedLoop" not in physical_plan(
        zones
    ) and "Cartesian" not in physical_plan(zones)
    cells = collect_sorted_rows(zones)
    assert len(cells) == 1001 * grid.count() > 0

    subset = [study.Scenario(*storms[i]) for i in (0, 63, 64, 1000)]
    expected = collect_sorted_rows(
        maps.build_scenario_zones(grid, forest, study.FINE_ZONING, subset)
    )
    assert [
        cell for cell in cells if cell[0] in {storm.name for storm in subset}
    ] == expected


@pytest.mark.parametrize("step", [0.08, 0.025])
def test_outlines_align_with_storm_maps_at_any_grid_step(
    spark, data_with, tmp_path, out_dir, stored, step
):
    outline = {
        "type": "Polygon",
        "coordinates": [rectangle(77.53, 28.73, 77.71, 28.91)],
    }
    properties = json.dumps({"ADM1_NAME": study.DIVISION})
    district = {
        "district_id": 1,
        "properties": properties,
        "geometry": json.dumps(outline),
    }
    data_dir = data_with(districts=[district])
    storms_csv = tmp_path / "storms.csv"
    storms_csv.write_text("rainfall_3d_cum,name,rainfall\n300,007,100\n")
    maps.storm_risk_maps(
        spark, data_dir, out_dir, str(storms_csv), step, settings=SMALL_FOREST_SETTINGS
    )

    def render_pixels(input_dir: str) -> dict[tuple, list]:
        maps.risk_map_images(spark, input_dir, out_dir, staged=True)
        side = study.TILE_SIDE
        return {
            (tile.layer, tile.tile_row * side + y, tile.tile_col * side + x): list(
                pixels[y, x]
            )
            for tile in stored("map_tiles").collect()
            for pixels in [decode(tile.png)[::-1]]
            for y, x in np.argwhere(pixels[:, :, 3])
        }

    plain = render_pixels(data_with(districts=None))
    outlined = render_pixels(data_dir)
    changed_cells = {cell for cell in plain if plain[cell] != outlined[cell]}
    rows, cols = (
        [int(edge // step) for edge in bounds]
        for bounds in ((28.73, 28.91), (77.53, 77.71))
    )
    box = product(range(rows[0], rows[1] + 1), range(cols[0], cols[1] + 1))
    assert changed_cells == {
        ("007", row, col) for row, col in box if row in rows or col in cols
    }


def test_storm_maps_are_empty_without_storms(spark, data_with):
    assert (
        maps.storm_risk_maps(
            spark, data_with(rain_cells=[]), settings=SMALL_FOREST_SETTINGS
        ).collect()
        == []
    )


def test_coarse_maps_skip_unreadable_districts(spark, data_with, out_dir, caplog):
    data_dir = data_with(districts=None)
    Path(data_dir, "districts.parquet").write_text("Made up for the test: not Parquet.")
    zones = maps.scenario_risk_maps_coarse(
        spark, data_dir, out_dir, SMALL_FOREST_SETTINGS
    )
    assert_valid_zonation(zones.toPandas(), study.COARSE_ZONING, reach=14)
    assert "without districts" in caplog.text


def test_empty_catalog_leaves_downstream_stages_without_input(
    spark, data_with, out_dir, caplog
):
    data_dir = data_with(slide_reports=[])
    assert maps.catalog_to_risk_maps(spark, data_dir, out_dir).isEmpty()
    assert "no usable event" in caplog.text
    for stage in (build_feature_table, train_and_evaluate, maps.scenario_risk_maps):
        with pytest.raises(FileNotFoundError, match="No table is stored"):
            stage(spark, data_dir, out_dir, staged=True)


def test_interrupted_run_resumes_and_produces_same_maps(
    spark, tiny_dir, out_dir, stored, monkeypatch, caplog
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maps, "train_and_evaluate", interrupt)
        maps.catalog_to_risk_maps(
            spark, tiny_dir, out_dir, settings=SMALL_FOREST_SETTINGS
        )
    resumed = maps.catalog_to_risk_maps(
        spark, tiny_dir, out_dir, settings=SMALL_FOREST_SETTINGS
    )
    assert "from the stored training_points" in caplog.text
    assert "from the stored feature_table" in caplog.text
    assert stored("model_metrics").count() == 38
    assert_valid_zonation(resumed.toPandas(), study.FINE_ZONING, reach=6)
    assert collect_sorted_rows(resumed) == collect_sorted_rows(
        maps.catalog_to_risk_maps(spark, tiny_dir, settings=SMALL_FOREST_SETTINGS)
    )


def test_storm_day_is_earliest_day_with_most_events(spark, data_with, out_dir, stored):
    days = [
        "2020-07-05",
        "2020-07-04",
        "2020-07-04 09:00:00",
        "2020-07-05",
        "2020-01-01",
    ]
    header = {"variable_name": "rf", "dimension_names": ["t", "lat", "lon"]}
    data_dir = data_with(
        slide_reports=[
            {"event_date": d, "latitude": 0.0, "longitude": 0.0, **STUDY_REGION}
            for d in days
        ],
        rain_files=[
            {
                "file_id": n,
                "file_name": f"{2019 + n}.nc",
                "time_units": "2020-07-01",
                **header,
            }
            for n in range(3)
        ],
        rain_cells=[
            {
                "file_id": n,
                "time_offset": offset,
                "lat": 29.0,
                "lon": lon,
                "rain_mm": mm,
            }
            for n in range(3)
            for offset in range(5)
            for lon, mm in ((77.5, 2.0**offset), (77.9, None))
        ],
    )
    scored = maps.storm_day_probabilities(
        spark, data_dir, SMALL_FOREST_SETTINGS, cache_dir=out_dir
    )
    # Both axis discovery and the rainfall lookup must skip the files for other years.
    assert collect_sorted_rows(
        stored("rain_*/axes").select("rain_year").distinct()
    ) == [(2020,)]
    assert "EqualTo(file_id,1)" in physical_plan(scored)
    cells = scored.toPandas()
    west = cells[cells.map_col < 3885]
    east = cells[cells.map_col >= 3885]
    assert set(cells.storm_day.astype(str)) == {"2020-07-04"}
    assert set(zip(west.rainfall, west.rainfall_3d_cum)) == {(8.0, 7.0)}
    assert west.probability.between(0, 1).all()
    assert len(east) and east.probability.isna().all()


def decode(png: bytes) -> np.ndarray:
    """Decode an unfiltered RGBA PNG into a pixel array, verifying each chunk's CRC."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(png):
        end = offset + 8 + int.from_bytes(png[offset : offset + 4], "big")
        assert zlib.crc32(png[offset + 4 : end]) == int.from_bytes(
            png[end : end + 4], "big"
        )
        chunks[png[offset + 4 : offset + 8]], offset = png[offset + 8 : end], end + 4
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
    width, height = struct.unpack(">2I", chunks[b"IHDR"][:8])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    return scanlines[:, 1:].reshape(height, width, 4)


def test_cells_round_trip_through_tiles(table, monkeypatch):
    monkeypatch.setattr(study, "TILE_SIDE", 4)
    cells = [
        ("a", r, c, r + 9.0, c + 9.0, 255.0)
        for r in range(-5, 3)
        for c in range(-2, r + 5)
    ]
    decoded_cells = [
        (
            tile.layer,
            tile.tile_row * 4 + 3 - y,
            tile.tile_col * 4 + x,
            *pixels[y, x, :3] * 1.0,
        )
        for tile in maps.render_tiles(table(cells, COLOURED_CELL_SCHEMA)).collect()
        for pixels in [decode(tile.png)]
        for y, x in np.argwhere(pixels[:, :, 3])
    ]
    assert sorted(decoded_cells) == cells


def test_rasterized_outlines_have_no_gaps(table):
    rings = table([("a", 0, rectangle(-0.03, -0.01, 0.07, 0.05))], RING_SCHEMA)
    border = [
        (r, c)
        for r in range(-1, 3)
        for c in range(-2, 4)
        if r in (-1, 2) or c in (-2, 3)
    ]
    assert collect_sorted_rows(maps.rasterize_outlines(rings)) == border


def test_risk_map_images(spark, awkward_dir, tmp_path):
    tiles = maps.risk_map_images(spark, awkward_dir, str(tmp_path)).collect()
    images = [decode(path.read_bytes()) for path in tmp_path.glob("map_images/*/*.png")]
    assert len(images) == len(tiles)
    assert len(list_committed_folders(spark, f"{tmp_path}/map_images")) == 1
    opaque = np.concatenate([pixels[pixels[:, :, 3] > 0] for pixels in images])
    assert len(opaque) == maps.shaded_risk_map(spark, awkward_dir).count()
    assert 0 < (opaque[:, :3].max(axis=1) < 80).mean() < 0.5


def test_renders_stored_scenario_maps_without_districts(spark, table, out_dir):
    cell_schema = "map_row bigint, map_col bigint"
    zones = table(
        [(0, 0, "monsoon", "Very High")],
        f"{cell_schema}, scenario string, risk_class string",
    )
    zones.write.partitionBy("scenario").parquet(
        next_version_folder(spark, f"{out_dir}/risk_maps")
    )
    hillshade = table([(0, 0, 0.0)], f"{cell_schema}, shade double")
    hillshade.write.parquet(next_version_folder(spark, f"{out_dir}/map_hillshade"))
    maps.risk_map_images(spark, out_dir, out_dir, staged=True)
    (path,) = Path(out_dir).glob("map_images/*/monsoon_0_0.png")
    assert decode(path.read_bytes())[-1, 0].tolist() == [140, 16, 18, 255]


def test_forest_fit_and_storm_day_preparation_run_concurrently(
    spark, tiny_dir, monkeypatch
):
    barrier = Barrier(2, timeout=120)

    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    for name in ("fit_forest", "terrain_grid"):
        monkeypatch.setattr(maps, name, with_barrier(getattr(maps, name)))
    assert (
        maps.storm_day_probabilities(spark, tiny_dir, SMALL_FOREST_SETTINGS)
        .dropna()
        .count()
        > 0
    )


def test_storm_day_rainfall_is_looked_up_per_grid_point(spark, tiny_dir, monkeypatch):
    lookup_counts = []
    original_lookup = rainfall.with_nearest_reading

    def spy_lookup(points, *args):
        lookup_counts.append(points.count())
        return original_lookup(points, *args)

    monkeypatch.setattr(rainfall, "with_nearest_reading", spy_lookup)
    cell_count = maps.storm_day_probabilities(
        spark, tiny_dir, SMALL_FOREST_SETTINGS
    ).count()
    assert cell_count == terrain_grid(spark, tiny_dir).count()
    assert 0 < sum(lookup_counts) < cell_count
