"""Tests for landslide buffers, checked against pairwise distances, and for safe point sampling."""

from datetime import datetime
from itertools import product

import numpy as np
import pytest
from scarpline.plans.features import catalog_to_training_csv
from tests.awkward_tables import STUDY_REGION
from tests.brute_force import connected_components, pairwise_distances

RADIUS = 0.05
EVENT_SCHEMA = "event_id bigint, latitude double, longitude double"
STORM = datetime(2020, 7, 31, 13)
QUIET = datetime(2021, 1, 5)
PIXELS = list(product(range(-10, 40, 2), repeat=2))


def random_locations(seed: int) -> np.ndarray:
    """Generate points near the origin: sparse, clustered, spaced exactly RADIUS apart, and duplicated."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.uniform(-0.6, 0.6, (150, 2)),
            rng.normal((0.1, -0.02), 0.02, (250, 2)),
            rng.integers(-4, 5, (60, 2)) * RADIUS,
            [(0.3, 0.3)] * 40,
        ]
    )


def with_sequential_ids(locations: np.ndarray) -> list[tuple]:
    return [(i, *location) for i, location in enumerate(locations.tolist())]


def expected_clusters(events: np.ndarray) -> list[tuple]:
    sites, counts = np.unique(events, axis=0, return_counts=True)
    adjacency = pairwise_distances(sites, sites) < RADIUS
    return [
        (
            *sites[site],
            int(counts[site]),
            *sites[min(cluster)],
            len(cluster),
            int(counts[cluster].sum()),
        )
        for cluster in connected_components(
            range(len(sites)), lambda site: np.flatnonzero(adjacency[site])
        )
        for site in cluster
    ]


def make_report(
    event_id: int | None, latitude: float, longitude: float, time: datetime = STORM
) -> dict:
    location = {"latitude": latitude, "longitude": longitude}
    return {"event_id": event_id, "event_date": str(time), **location, **STUDY_REGION}


def make_safe_point(point_id: int, latitude: float, longitude: float) -> dict:
    return {
        "point_id": point_id,
        "latitude": latitude,
        "longitude": longitude,
        "label": 0,
    }


def test_empty_dem_yields_no_safe_points_and_empty_catalog_writes_no_files(
    spark, data_with, tmp_path, caplog
):
    data_dir = data_with(slide_reports=[make_report(1, 0.0, 0.0)], dem_pixels=[])
    (point,) = catalog_to_training_csv(spark, data_dir).collect()
    assert (point.event_id, point.event_time, point.label, point.complete) == (
        1,
        STORM,
        1,
        False,
    )
    assert "try a smaller buffer" in caplog.text

    empty_df = catalog_to_training_csv(
        spark, data_with(slide_reports=[]), str(tmp_path)
    )
    assert (empty_df.collect(), empty_df.columns) == ([], list(point.asDict()))
    assert not list(tmp_path.iterdir())
