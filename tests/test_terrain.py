"""Tests for terrain bands on small, hand-checkable rasters and for the persisted map grid."""

import math
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from scarpline.plans import terrain
from scarpline.sources.schemas import SCHEMAS
from tests.compare import assert_near_quantile, physical_plan, collect_sorted_rows


@pytest.fixture
def land(data_with):
    """Return a factory for data directories with a square DEM centred on the origin."""

    def make_data_dir(elevation_fn, radius: int = 1, **tables) -> str:
        pixels = [
            {"pixel_row": row, "pixel_col": col, "elevation": elevation_fn(row, col)}
            for row, col in product(range(-radius, radius + 1), repeat=2)
        ]
        return data_with(dem_pixels=pixels, **tables)

    return make_data_dir


@pytest.fixture
def scenes(table):
    return table(
        [(n, "made up", datetime(2020, 1, 1), 0.0) for n in range(3)], SCHEMAS["scenes"]
    )


def centre(raster_df):
    return raster_df.where(
        (F.col("pixel_row") == 0) & (F.col("pixel_col") == 0)
    ).first()


def test_slope_aspect_and_curvature_of_plane_rising_east(spark, land):
    plane_dir = land(lambda row, col: 1110 * col)
    slope_df = terrain.slope_aspect(spark, plane_dir)
    assert (centre(slope_df).slope, centre(slope_df).aspect) == (45, 270)
    assert slope_df.dropna().count() == 1
    assert centre(terrain.terrain_curvature(spark, plane_dir)).curvature == 0


@pytest.mark.parametrize(
    ("eastward", "northward", "bearing"),
    [(0, -1, 0), (-1, 0, 90), (0, 1, 180), (1, -1, 315), (0, 0, 0)],
)
def test_aspect_points_downhill(spark, land, eastward, northward, bearing):
    plane_dir = land(lambda row, col: northward * row + eastward * col)
    assert centre(terrain.slope_aspect(spark, plane_dir)).aspect == bearing


def test_curvature_and_tpi_of_isolated_peak(spark, land, as_if_large):
    peak_dir = land(lambda row, col: 317 * (row == col == 0), radius=12)
    assert centre(terrain.terrain_curvature(spark, peak_dir)).curvature == -8 * 317
    position = centre(terrain.topographic_position(spark, peak_dir))
    assert (position.pixels, position.mean_elevation, position.tpi) == (317, 1, 316)


@pytest.mark.parametrize(
    ("flow", "rise", "ratio"),
    [
        (10, 1110, 10),
        (10, 0, 10_000),
        (0, 1110, None),
        (-1, 1110, None),
        (None, 1110, None),
    ],
)
def test_wetness_index_is_finite_or_null(spark, land, flow, rise, ratio):
    flows = [{"flow_row": 0, "flow_col": 0, "flow_accum": flow}]
    wetness_df = terrain.wetness_index(
        spark, land(lambda row, col: rise * col, flow_cells=flows)
    )
    actual = [pixel.twi for pixel in wetness_df.collect() if pixel.twi is not None]
    assert actual == pytest.approx([math.log(ratio)] if ratio else [])


def test_resampling_preserves_plane_slope_at_any_step_and_pixel_size(
    spark, land, tmp_path
):
    plane_dir = land(lambda row, col: 30 * col, radius=7)
    cells_df = terrain.resample_terrain(
        spark, plane_dir, str(tmp_path), [0.01, 0.03], pixel_metres=30
    )
    origin_df = cells_df.where((F.col("cell_row") == 0) & (F.col("cell_col") == 0))
    actual = collect_sorted_rows(
        origin_df.select(
            "factor", "cell_m", "elevation", "slope", "aspect", "curvature"
        )
    )
    assert actual == [(1, 30, 0, 45, 270, 0), (3, 90, 30, 45, 270, 0)]
    assert {path.name for path in tmp_path.glob("*/*/factor=*")} == {
        "factor=1",
        "factor=3",
    }
    with pytest.raises(ValueError, match="multiple of 0.01"):
        terrain.resample_terrain(spark, plane_dir, map_steps=[0.025])


def test_uniform_hillshade_is_not_contrast_stretched(spark, land):
    cells = terrain.hillshade(spark, land(lambda row, col: 100)).collect()
    assert [cell.shade for cell in cells] == pytest.approx([math.sqrt(0.5)] * 9)


@pytest.mark.parametrize("listed_scenes", [2, 3])
def test_composite_handles_skewed_pixel_key(table, scenes, monkeypatch, listed_scenes):
    monkeypatch.setattr(terrain, "LISTED_SCENES", listed_scenes)
    readings = [(n % 3, int(n < 3), 0, n % 3 * 10, n % 3 or None) for n in range(9000)]
    composite_df = terrain.build_pixel_composite(
        table(readings, SCHEMAS["scene_pixels"]), scenes
    )
    assert ("collect_" in physical_plan(composite_df)) == (listed_scenes == 3)
    assert collect_sorted_rows(composite_df.drop("red", "nir", "ndvi")) == [
        (r, 0, 3, 10.0, 1.5) for r in (0, 1)
    ]


def test_ndvi_is_null_when_reflectances_sum_to_zero(table, scenes, monkeypatch):
    monkeypatch.setattr(terrain, "REFLECTANCE_OFFSET", 0.0)
    readings_df = table([(0, 0, 0, 1, 3), (0, 1, 0, -1, 1)], SCHEMAS["scene_pixels"])
    ndvi_df = terrain.build_pixel_composite(readings_df, scenes).select(
        "pixel_row", "ndvi"
    )
    assert collect_sorted_rows(ndvi_df) == [(0, pytest.approx(0.5)), (1, None)]


def test_approximate_band_medians_are_within_tolerance(spark, small_dir):
    bands_pdf = terrain.terrain_bands(spark, small_dir).toPandas()
    estimates = terrain.band_medians_approx(spark, small_dir).collect()
    assert [row.band for row in estimates] == list(bands_pdf.columns[2:])
    for band, non_null_count, null_count, median in estimates:
        assert (non_null_count, null_count) == (
            bands_pdf[band].count(),
            bands_pdf[band].isna().sum(),
        )
        assert_near_quantile(median, bands_pdf[band].dropna(), 0.5)


def test_persisted_grid_is_reused_only_if_complete_and_inputs_match(
    spark, tiny_dir, awkward_dir, tmp_path, caplog
):
    def build_grid(data_dir: str, **options) -> tuple[str, list]:
        caplog.clear()
        grid = collect_sorted_rows(
            terrain.build_map_grid(spark, data_dir, str(tmp_path), **options)
        )
        return caplog.messages[-1].split()[0], grid

    action, grid = build_grid(tiny_dir)
    assert action == "Built"
    assert build_grid(tiny_dir) == ("Reusing", grid)
    (success_marker,) = tmp_path.glob("*/*/_SUCCESS")
    success_marker.unlink()
    assert build_grid(tiny_dir) == ("Built", grid)
    assert build_grid(tiny_dir, stride=8)[0] == build_grid(awkward_dir)[0] == "Built"
