import math
import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from scarpline.operators.rectilinear import area_weighted_means, area_weighted_sums
from scarpline.operators.regridding import Grid
from tests.compare import assert_same_rows, physical_plan, collect_sorted_rows

READING_SCHEMA = "file bigint, day bigint, lat double, lon double, depth double"
SINGLE_POINT_AXIS_STEP = 0.25

# Lat/lon axes per file: irregular spacing, overlap with file 1, a single point, and a polar grid.
AXES = {
    1: ([-0.5, -0.25, 0.1, 0.9], [-0.3, 0.0, 0.05]),
    2: ([0.375, 0.125], [-0.125, 0.125, 0.375]),
    3: ([61.3], [7.7]),
    4: ([89.0, 89.5, 90.0], [10.0, 10.5]),
}


def area(south: float, north: float, west: float, east: float) -> float:
    """Return the area of a bounding box on the unit sphere, or 0 if its bounds are inverted."""
    low, high = (
        math.sin(math.radians(min(90, max(-90, edge)))) for edge in (south, north)
    )
    return max(0, high - low) * max(0, east - west)


def compute_cell_bounds(centres: set[float]) -> dict[float, tuple]:
    ordered = sorted(centres)
    steps = [b - a for a, b in pairwise(ordered)] or [SINGLE_POINT_AXIS_STEP]
    padded = [ordered[0] - steps[0], *ordered, ordered[-1] + steps[-1]]
    return dict(zip(ordered, pairwise((a + b) / 2 for a, b in pairwise(padded))))


def reading_boxes(readings: list[tuple]):
    """Yield (day, bounding box, depth) for each reading whose depth is not null or NaN."""
    axes = defaultdict(set)
    for file, _, lat, lon, _ in readings:
        axes[file, "lat"].add(lat)
        axes[file, "lon"].add(lon)
    bounds = {axis: compute_cell_bounds(centres) for axis, centres in axes.items()}
    for file, day, lat, lon, depth in readings:
        if depth is not None and not math.isnan(depth):
            yield day, (*bounds[file, "lat"][lat], *bounds[file, "lon"][lon]), depth


def reference_area_means(readings: list[tuple], grid: Grid) -> list[tuple]:
    """Intersect each reading's box with nearby cells and return (day, lat, lon, mean, coverage) rows."""

    def cell_intervals(low: float, high: float, origin) -> list[tuple]:
        first, last = (math.floor((edge - origin) / grid.step) for edge in (low, high))
        return list(pairwise(origin + n * grid.step for n in range(first, last + 2)))

    contributions = defaultdict(list)
    overlap_cache = {}
    for day, box, depth in reading_boxes(readings):
        if box not in overlap_cache:
            south, north, west, east = box
            rows = cell_intervals(south, north, grid.origin_latitude)
            overlap_cache[box] = [
                (float((s + n) / 2), float((w + e) / 2), overlap / area(s, n, w, e))
                for (s, n), (w, e) in product(
                    rows, cell_intervals(west, east, grid.origin_longitude)
                )
                if (
                    overlap := area(
                        max(s, south), min(n, north), max(w, west), min(e, east)
                    )
                )
            ]
        for *centre, weight in overlap_cache[box]:
            if weight > 1e-9:
                contributions[(day, *centre)].append((weight, depth))
    coverages = {
        cell: sum(weight for weight, _ in pairs)
        for cell, pairs in contributions.items()
    }
    return [
        (
            *cell,
            sum(weight * depth for weight, depth in contributions[cell]) / coverage,
            coverage,
        )
        for cell, coverage in coverages.items()
    ]


def random_readings(num_days: int) -> list[tuple]:
    rng = random.Random(5)
    return [
        (file, *coords, rng.choice([None, math.nan, *[rng.uniform(0, 99)] * 8]))
        for file, axes in AXES.items()
        for coords in product(range(num_days), *axes)
    ]


def compute_area_means(readings, grid: Grid):
    sums = area_weighted_sums(
        readings, "file", "depth", grid, SINGLE_POINT_AXIS_STEP, ["day"]
    )
    return area_weighted_means(sums, "depth", grid, ["day"])


@pytest.mark.parametrize(
    "grid", [Grid(1), Grid(0.25, -0.125, -0.125), Grid(0.07, 0.003, 0.05)]
)
def test_means_match_reference_and_conserve_volume(table, grid):
    readings = random_readings(2)
    half_step = float(grid.step) / 2
    means = compute_area_means(table(readings, READING_SCHEMA), grid)
    assert physical_plan(means).count(") Exchange") == 1
    cells = collect_sorted_rows(means)
    assert_same_rows(cells, reference_area_means(readings, grid))
    volume = sum(
        depth
        * coverage
        * area(lat - half_step, lat + half_step, lon - half_step, lon + half_step)
        for _, lat, lon, depth, coverage in cells
    )
    assert volume == pytest.approx(
        sum(depth * area(*box) for _, box, depth in reading_boxes(readings))
    )


def test_large_axes_use_salted_join_and_invalid_rows_are_ignored(table, as_if_large):
    readings, grid = random_readings(12), Grid(0.3)
    invalid_rows = [
        (None, 0, 0.0, 0.0, 1.0),
        (1, 0, None, 0.2, 1.0),
        (1, 0, 0.2, math.nan, 1.0),
    ]
    result = compute_area_means(
        table(readings + invalid_rows, READING_SCHEMA).withColumn(
            "share", F.lit("own")
        ),
        grid,
    )
    assert "salt" in physical_plan(result)
    assert_same_rows(result, reference_area_means(readings, grid))


def test_empty_input_returns_no_cells(table):
    assert compute_area_means(table([], READING_SCHEMA), Grid(1)).isEmpty()
