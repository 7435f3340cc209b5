import json
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.coverage import MIN_COVERAGE, rasterise_polygons
from scarpline.operators.regridding import Grid
from scarpline.plans.district_areas import district_terrain_summary
from tests.compare import assert_same_rows, physical_plan

POLYGON_SCHEMA = "shape int, rings array<array<array<double>>>"


def make_box_ring(west: float, south: float, east: float, north: float) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_star_ring(
    rng: random.Random,
    centre_x: float,
    centre_y: float,
    min_radius: float,
    max_radius: float,
) -> list:
    """Return a star-shaped ring around a centre point, with a random winding order."""
    polar_coords = [
        (i * math.tau / 13, rng.uniform(min_radius, max_radius)) for i in range(13)
    ]
    ring = [
        [centre_x + radius * math.cos(angle), centre_y + radius * math.sin(angle)]
        for angle, radius in polar_coords
    ]
    return [*ring, ring[0]][:: rng.choice([1, -1])]


def clipped_area(ring: list, row: int, col: int) -> Fraction:
    """Return the area of a ring inside a unit cell, using Sutherland-Hodgman clipping."""
    for axis, edge, side in (
        (0, col, 1),
        (0, col + 1, -1),
        (1, row, 1),
        (1, row + 1, -1),
    ):
        clipped = []
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if side * (a[axis] - edge) >= 0:
                clipped.append(a)
            if (a[axis] - edge) * (b[axis] - edge) < 0:
                fraction = (edge - a[axis]) / (b[axis] - a[axis])
                clipped.append(
                    [start + fraction * (end - start) for start, end in zip(a, b)]
                )
        ring = clipped
    return (
        abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1])))
        / 2
    )


@pytest.mark.parametrize("grid", [Grid(1), Grid(0.7, 0.13, -0.4), Grid(20, -10, -10)])
def test_coverage_matches_exact_clipping(table, grid):
    rng = random.Random(8)
    polygons = [
        (1, [make_star_ring(rng, 0, 0, 2, 4), make_star_ring(rng, 0, 0, 0.5, 1.8)]),
        (1, [make_star_ring(rng, 6.5, 1, 0.2, 1)]),
        (
            2,
            [
                make_box_ring(-3, -2, 2, 3),
                make_box_ring(-1, 0, 1, 1),
                make_box_ring(1.25, 2, 1.5, 2.5),
            ],
        ),
        (3, [make_box_ring(0.41, 0.42, 0.43, 0.44)]),
        (None, [[[-4.0, -4.0], [4.0, 4.0], [4.0, 3.99]]]),
        (4, [[[0.0, 0.0], [2.0, 2.0], [0.0, 0.0]]]),
        (5, [[]]),
        (6, None),
    ]
    origin = (grid.origin_longitude, grid.origin_latitude)
    areas = Counter()
    for shape, rings in polygons:
        for ring_index, ring in enumerate(filter(None, rings or [])):
            ring = [
                [(Fraction(v) - o) / grid.step for v, o in zip(vertex, origin)]
                for vertex in ring
            ]
            cell_ranges = (
                range(math.floor(min(axis)), math.ceil(max(axis)))
                for axis in zip(*ring)
            )
            for col, row in product(*cell_ranges):
                areas[shape, row, col] += clipped_area(ring, row, col) * (
                    -1 if ring_index else 1
                )
    expected = [
        (*cell, float(area)) for cell, area in areas.items() if area > MIN_COVERAGE
    ]
    assert_same_rows(
        rasterise_polygons(table(polygons, POLYGON_SCHEMA), ["shape"], grid), expected
    )


def test_large_polygon_is_balanced_across_partitions_with_one_shuffle(spark, table):
    diamond = [[0.0, -5.0], [5.0, 0.0], [0.0, 5.0], [-5.0, 0.0]]
    cells_df = rasterise_polygons(
        table([(1, [diamond])], POLYGON_SCHEMA), ["shape"], Grid(0.01)
    )
    assert physical_plan(cells_df).count(") Exchange") == 1
    partition_totals = (
        cells_df.groupBy(F.spark_partition_id())
        .agg(F.sum("coverage").alias("area"))
        .toPandas()
    )
    assert partition_totals.area.sum() == pytest.approx(500_000)
    assert len(partition_totals) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partition_totals.area.max() < 1.5 * partition_totals.area.mean()


def test_terrain_summary_includes_districts_without_a_pixel_centre(spark, data_with):
    def make_district(district_id: int, *rings: list) -> dict:
        return {
            "district_id": district_id,
            "properties": json.dumps(
                {"ADM1_NAME": study.DIVISION, "ADM2_NAME": "Dale"}
            ),
            "geometry": json.dumps({"type": "Polygon", "coordinates": rings}),
        }

    elevations = [4000, 6000, None]
    dem = [
        {"pixel_row": 0, "pixel_col": col, "elevation": z}
        for col, z in enumerate(elevations)
    ]
    sliver = make_box_ring(0.007, 0.0, 0.011, 0.001)
    districts = [
        make_district(1, sliver),
        make_district(2, sliver),
        make_district(3, make_box_ring(0.018, 0, 0.022, 0.01)),
    ]
    districts += [
        make_district(
            4,
            make_box_ring(1, 1, 1.02, 1.02),
            make_box_ring(1.005, 1.005, 1.015, 1.015),
        ),
        make_district(5),
    ]
    summary_df = district_terrain_summary(
        spark, data_with(dem_pixels=dem, districts=districts)
    )
    pixel_km2 = 1.11**2
    assert_same_rows(
        summary_df,
        [
            (1, "Dale", 0.04 * pixel_km2, 1.0, 4500.0, None, None, 0.25),
            (2, "Dale", 0.04 * pixel_km2, 1.0, 4500.0, None, None, 0.25),
            (3, "Dale", 0.4 * pixel_km2, 0.5, 6000.0, None, None, 1.0),
            (4, "Dale", 3 * pixel_km2, 0.0, None, None, None, None),
        ],
    )
