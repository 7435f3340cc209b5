import json
import random
from itertools import product
from pathlib import Path

from scarpline.plans.zonation import risk_zone_polygons, risk_zones, zone_rings
from tests.brute_force import connected_components
from tests.compare import collect_sorted_rows

CELL_SCHEMA = "layer string, map_row bigint, map_col bigint, risk_class string"


def pieces(cells: set) -> list[list]:
    def get_neighbours(cell: tuple) -> set:
        row, col = cell
        return {(row - 1, col), (row + 1, col), (row, col - 1), (row, col + 1)} & cells

    return connected_components(cells, get_neighbours)


def reference_rings(rows: list[tuple]) -> list[tuple]:
    """Trace each zone's boundary edge by edge, one ring per connected component of its complement."""
    rings = []
    for layer, risk_class in {(row[0], row[3]) for row in rows}:
        for zone in pieces(
            {row[1:3] for row in rows if (row[0], row[3]) == (layer, risk_class)}
        ):
            padded_bbox = product(
                *(range(min(axis) - 1, max(axis) + 2) for axis in zip(*zone))
            )
            boundaries = []
            for component in map(set, pieces(set(padded_bbox) - set(zone))):
                next_vertex = {}
                for r, c in zone:
                    corners = [(r, c), (r, c + 1), (r + 1, c + 1), (r + 1, c), (r, c)]
                    for side, neighbour in enumerate(
                        [(r - 1, c), (r, c + 1), (r + 1, c), (r, c - 1)]
                    ):
                        if neighbour in component:
                            next_vertex[corners[side]] = corners[side + 1]
                vertices = [min(next_vertex)]
                while len(vertices) < len(next_vertex):
                    vertices.append(next_vertex[vertices[-1]])
                triples = zip(
                    vertices[-1:] + vertices, vertices, vertices[1:] + vertices
                )
                boundaries.append(
                    [b for a, b, c in triples if a[0] != c[0] and a[1] != c[1]]
                )
            for ring_no, corners in enumerate(sorted(boundaries)):
                ring = [[col / 50, row / 50] for row, col in corners + corners[:1]]
                rings.append((layer, *min(zone), ring_no, risk_class, len(zone), ring))
    return rings


def test_hole_touching_exterior_ring_at_corner_is_separate_ring(table):
    cells = [
        ("a", r, c, "High") for r, c in product(range(3), repeat=2) if not r == c > 0
    ]
    rings_in_grid_coords = [
        [(round(50 * x), round(50 * y)) for x, y in row[-1]]
        for row in collect_sorted_rows(zone_rings(table(cells, CELL_SCHEMA)))
    ]
    assert rings_in_grid_coords == [
        [(0, 0), (3, 0), (3, 2), (2, 2), (2, 3), (0, 3), (0, 0)],
        [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)],
    ]


def test_random_and_nested_zones_match_reference_across_tiles(table, as_if_large):
    rng = random.Random(7)
    grid_coords = list(product(range(-13, 14), range(-9, 16)))
    cells = [
        ("maze", *cell, rng.choice(["High"] * 5 + ["Low"] * 2)) for cell in grid_coords
    ]
    cells = [cell for cell in cells if rng.random() < 0.95]
    cells += [
        ("nest", r, c, ["Low", "Masked"][max(abs(r), abs(c)) // 2 % 2])
        for r, c in grid_coords
    ]
    assert collect_sorted_rows(
        zone_rings(table(cells, CELL_SCHEMA))
    ) == collect_sorted_rows(reference_rings(cells))


def test_outlook_zones_are_written_as_geojson_polygons(spark, tiny_dir, out_dir):
    rings = collect_sorted_rows(risk_zone_polygons(spark, tiny_dir, out_dir))
    cells_df = risk_zones(spark, tiny_dir).select(
        "layer", "map_row", "map_col", "risk_class"
    )
    assert rings == collect_sorted_rows(reference_rings(collect_sorted_rows(cells_df)))

    written_rings = []
    for path in Path(out_dir).glob("zone_polygons/*/part-*"):
        document = json.loads(path.read_text())
        assert document["type"] == "FeatureCollection"
        for polygon in document["features"]:
            assert (polygon["type"], polygon["geometry"]["type"]) == (
                "Feature",
                "Polygon",
            )
            *zone_key, risk_class, cell_count = polygon["properties"].values()
            for ring_no, ring in enumerate(polygon["geometry"]["coordinates"]):
                written_rings.append((*zone_key, ring_no, risk_class, cell_count, ring))
    assert collect_sorted_rows(written_rings) == rings


def test_empty_input_produces_no_polygons(spark, data_with):
    assert risk_zone_polygons(spark, data_with(outlook_cells=[])).collect() == []
