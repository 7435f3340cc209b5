"""Test smoothing, masks, risk classes and patches against brute-force reference results."""

from itertools import product

import numpy as np
import pytest

from scarpline import study
from scarpline.plans import zonation
from tests.brute_force import gaussian_blur, connected_components
from tests.compare import assert_same_rows

CELL_SCHEMA = "smoothed double, slope double, elevation double"
ZONE_SCHEMA = "layer string, map_row bigint, map_col bigint, probability double, risk_class string"


def make_outlook_feature(layer: str, row: int, col: int, score: float) -> dict:
    return {
        "geometry": {"coordinates": [(col + 0.5) / 50, (row + 0.5) / 50]},
        "properties": {"layer": layer, "score": score},
    }


@pytest.mark.parametrize(("sigma", "reach"), [(1.5, 6), (3.5, 14)])
def test_smoothing_reflects_repeatedly_when_kernel_exceeds_grid(
    spark, data_with, as_if_large, sigma, reach
):
    rng = np.random.default_rng(3)
    layers = {"wide": rng.random((35, 41)), "narrow": rng.random((2, 19))}
    layers["wide"][0, 3] = np.nan
    samples = [
        make_outlook_feature(name, row * 2 - 9, col - 5, score)
        for name, matrix in layers.items()
        for (row, col), score in np.ndenumerate(matrix)
        if not np.isnan(score)
    ]
    grid_df = zonation.grid_cell_means(spark, data_with(outlook_cells=samples))
    result_pdf = zonation.with_gaussian_smoothing(
        grid_df, "layer", "mean_score", sigma
    ).toPandas()
    assert set(result_pdf.layer) == set(layers)
    for name, cells in result_pdf.groupby("layer"):
        smoothed = cells.pivot(index="map_row", columns="map_col", values="smoothed")
        np.testing.assert_allclose(
            smoothed, gaussian_blur(layers[name], sigma, reach), atol=1e-12
        )


def test_smoothing_preserves_constant_layer_exactly(spark, data_with):
    samples = [
        make_outlook_feature("a", row, col, 0.3)
        for row, col in product(range(9), repeat=2)
    ]
    grid_df = zonation.gaussian_smooth(spark, data_with(outlook_cells=samples))
    assert {cell.smoothed for cell in grid_df.collect()} == {0.3}


@pytest.mark.parametrize("zoning", [study.FINE_ZONING, study.COARSE_ZONING])
def test_boundary_value_is_assigned_to_higher_class(table, zoning):
    cells_df = table(
        [(value, None, None) for value in (0.0, *zoning.edges, 1.0, None)], CELL_SCHEMA
    )
    classes = [
        cell.risk_class
        for cell in zonation.with_risk_classes(cells_df, zoning).collect()
    ]
    assert classes == [*study.RISK_COLOURS, "Very High", "Masked"]


@pytest.mark.parametrize(
    ("zoning", "alpine"), [(study.FINE_ZONING, None), (study.COARSE_ZONING, 0.0)]
)
def test_probability_is_masked_and_clamped(table, zoning, alpine):
    rows = [
        (None, 4.9, 0.0),
        (0.7, 4.9, 5001.0),
        (1.2, 5.0, 5000.0),
        (-0.1, None, None),
    ]
    zones_df = zonation.with_risk_classes(table(rows, CELL_SCHEMA), zoning)
    assert [cell.probability for cell in zones_df.collect()] == [0.0, alpine, 1.0, 0.0]


def expected_patches(zones_df) -> list[tuple]:
    high_risk_cells = {
        (cell.layer, cell.map_row, cell.map_col): cell.probability
        for cell in zones_df.collect()
        if cell.risk_class in ("High", "Very High")
    }

    def get_neighbours(cell: tuple) -> list[tuple]:
        layer, row, col = cell
        return [
            (layer, row + r, col + c) for r, c in ((0, 1), (1, 0), (0, -1), (-1, 0))
        ]

    def summarise_patch(patch: list[tuple]) -> tuple:
        _, rows, cols = zip(*patch)
        return (
            *min(patch),
            len(patch),
            max(rows),
            min(cols),
            max(cols),
            max(map(high_risk_cells.get, patch)),
        )

    return [
        summarise_patch(patch)
        for patch in connected_components(high_risk_cells, get_neighbours)
    ]


@pytest.mark.parametrize("tile_side", [2, 256])
def test_patches_connect_paths_of_any_length(spark, table, monkeypatch, tile_side):
    monkeypatch.setattr(study, "TILE_SIDE", tile_side)
    rng = np.random.default_rng(5)
    patterns = {
        "serpent": lambda r, c: r % 2 == 0 or c == (24 if r % 4 == 1 else -20),
        "chequers": lambda r, c: (r + c) % 2 == 0,
        "blots": lambda r, c: rng.random() < 0.58,
    }
    cells = [
        (layer, r, c, rng.random(), "High" if is_high(r, c) else "Low")
        for (layer, is_high), r, c in product(
            patterns.items(), range(-20, 21), range(-20, 25)
        )
    ]
    zones_df = table(cells, ZONE_SCHEMA)
    monkeypatch.setattr(zonation, "risk_zones", lambda spark, data_dir: zones_df)
    assert_same_rows(
        zonation.high_risk_patches(spark, "unused"), expected_patches(zones_df)
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_outlook_patches_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = expected_patches(zonation.risk_zones(spark, data_dir))
    assert_same_rows(zonation.high_risk_patches(spark, data_dir), expected)
