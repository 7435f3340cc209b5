"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from scarpline.plans import catalog, rainfall, terrain, zonation
from tests.compare import physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def filter_plan_lines(prefix: str, plan: str) -> str:
    return "\n".join(line for line in plan.splitlines() if line.startswith(prefix))


@pytest.mark.parametrize(
    "query",
    [
        rainfall.point_rain_antecedent,
        terrain.sample_terrain_at_points,
        zonation.risk_class_shift,
    ],
)
def test_uses_only_equi_joins_and_vectorized_udfs(spark, tiny_dir, as_if_large, query):
    plan = physical_plan(query(spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (catalog.clean_events, 0),
        (rainfall.point_rain_nearest, 0),
        (rainfall.rolling_antecedent_rain, 1),
        (terrain.topographic_position, 1),
        (terrain.median_composite, 1),
    ],
)
def test_shuffle_count(spark, tiny_dir, query, expected):
    assert count_shuffles(physical_plan(query(spark, tiny_dir))) == expected


def test_storm_scenarios_apply_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = physical_plan(rainfall.storm_scenarios(spark, tiny_dir))
    assert "row_number(), 1, Partial" in plan


def test_rasters_are_not_broadcast_despite_small_files(spark, tiny_dir):
    assert "Broadcast" not in physical_plan(terrain.wetness_index(spark, tiny_dir))
    assert "Broadcast" not in physical_plan(zonation.risk_zones(spark, tiny_dir))


def test_catalog_scan_pushes_down_region_filter_and_prunes_description(spark, tiny_dir):
    plan = physical_plan(catalog.clean_events(spark, tiny_dir))
    assert "EqualTo(admin_division_name" in filter_plan_lines("PushedFilters", plan)
    assert "event_description" not in filter_plan_lines("ReadSchema", plan)


def test_rainfall_scans_push_down_file_filter_and_prune_year_partitions(
    spark, tiny_dir
):
    plan = physical_plan(rainfall.daily_rain(spark, tiny_dir))
    assert "In(file_id" in filter_plan_lines("PushedFilters", plan)
    plan = physical_plan(
        rainfall.rain_archive_load(spark, tiny_dir).filter(F.col("year") == 2020)
    )
    assert "= 2020" in filter_plan_lines("PartitionFilters", plan)
