"""Tests that streaming jobs produce the same rows as their batch equivalents, even after a crash."""

import inspect
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scarpline import study
from scarpline.cli import STREAMS
from scarpline.functions.dates import parse_event_time
from scarpline.plans import catalog, rainfall, terrain
from scarpline.plans.features import build_feature_table
from scarpline.plans.forest import (
    ForestSettings,
    fit_forest,
    train_and_evaluate,
    with_scores,
)
from scarpline.plans.training_data import training_matrix
from scarpline.sources.folders import list_committed_folders
from scarpline.streaming import deliveries
from tests.compare import assert_same_rows, collect_sorted_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=2, groves=1, max_depth=2)
CHANGE_SCHEMA = "key int, value int"
RAIN_FILE = {
    "file_id": 1,
    "file_name": "2020.nc",
    "time_units": "2020-01-01",
    "variable_name": "rf",
    "dimension_names": ["t", "lat", "lon"],
}


def corrupt_files(out_dir: str, pattern: str) -> None:
    """Corrupt the matching Parquet files so that any micro-batch that reads them fails."""
    paths = list(Path(out_dir).glob(f"{pattern}/**/*.parquet"))
    assert paths
    for path in paths:
        path.write_text("Made up for the test: not Parquet.")


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Write a slice of a table as a new landing file and run a job on the available data."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(job, source: str, rows: slice):
        file_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(pq.read_table(source)[rows], file_path)
        return job(spark, str(landing_dir), out_dir=out_dir, files_per_batch=1)

    return run


@pytest.fixture
def run_with_crash(deliver, out_dir):
    """Stream a table in three micro-batches, deleting the second's checkpoint commit to force a replay."""

    def run(job, source: str):
        deliver(job, source, slice(0, None, 3))
        deliver(job, source, slice(1, None, 3))
        commit_files = list(Path(out_dir).glob("progress/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        return deliver(job, source, slice(2, None, 3))

    return run


def test_clean_events(spark, awkward_dir, out_dir, run_with_crash):
    source = f"{awkward_dir}/slide_reports.parquet"
    result = run_with_crash(deliveries.stream_clean_events, source)
    expected = catalog.clean_events(spark, awkward_dir)
    events = spark.read.parquet(f"{out_dir}/clean_events")
    assert_same_rows(events.select(*expected.columns), expected)
    in_region = spark.read.parquet(source).filter(catalog.in_study_region(spark))
    assert result.count() == in_region.count()
    statuses = result.select("status", F.isnull("event_time")).distinct()
    assert collect_sorted_rows(statuses) == [
        ("bad_date", True),
        ("clean", False),
        ("no_coordinates", False),
    ]


def test_monthly_event_counts(spark, awkward_dir, run_with_crash):
    source = f"{awkward_dir}/slide_reports.parquet"
    expected = (
        spark.read.parquet(source)
        .withColumn("event_time", parse_event_time("event_date"))
        .dropna(subset="event_time")
        .groupBy(
            "country_name",
            "admin_division_name",
            F.year("event_time"),
            F.month("event_time"),
        )
        .agg(F.count("*"), F.count_distinct("event_id"))
    )
    assert_same_rows(
        run_with_crash(deliveries.stream_monthly_event_counts, source), expected
    )


def test_latest_reports(spark, awkward_dir, run_with_crash):
    source = f"{awkward_dir}/slide_reports.parquet"
    result = run_with_crash(deliveries.stream_latest_reports, source)
    newest_first = Window.partitionBy("event_id").orderBy(
        *map(F.desc, result.columns[1:])
    )
    ranked = spark.read.parquet(source).withColumn(
        "age", F.row_number().over(newest_first)
    )
    assert_same_rows(result, ranked.filter(F.col("age") == 1).select(*result.columns))


def test_point_features(spark, awkward_dir, out_dir, run_with_crash):
    source = f"{awkward_dir}/survey_points.parquet"
    result = run_with_crash(
        partial(deliveries.stream_point_features, data_dir=awkward_dir), source
    )
    expected = build_feature_table(spark, awkward_dir)
    batch_dirs = list_committed_folders(spark, f"{out_dir}/feature_table/batch=*")
    assert_same_rows(spark.read.parquet(*batch_dirs), expected)
    assert result.filter(F.col("complete")).count() == expected.count()
    assert_same_rows(
        result.select("point_id"), spark.read.parquet(source).select("point_id")
    )


def test_trains_on_streamed_points(spark, tiny_dir, out_dir, deliver):
    job = partial(deliveries.stream_point_features, data_dir=tiny_dir)
    points = deliver(job, f"{tiny_dir}/survey_points.parquet", slice(None))
    metrics = train_and_evaluate(
        spark, tiny_dir, out_dir, staged=True, settings=SMALL_FOREST_SETTINGS
    )
    confusion_total = sum(
        row.value for row in metrics.collect() if row.metric == "confusion"
    )
    assert confusion_total == points.filter(F.col("complete")).count()


def test_plot_scoring_reuses_first_saved_forest(spark, awkward_dir, run_with_crash):
    forest_settings = [
        ForestSettings(trees=6, groves=1, max_depth=4, seed=seed) for seed in range(3)
    ]
    settings_iter = iter(forest_settings)

    def score_with_next_settings(spark, landing_dir, **kwargs):
        return deliveries.stream_score_plots(
            spark, landing_dir, awkward_dir, settings=next(settings_iter), **kwargs
        )

    source = f"{awkward_dir}/field_plots.parquet"
    result = run_with_crash(score_with_next_settings, source)
    rain_slope_danger = F.col("rainfall_3d_cum") * F.col("slope")
    plots = spark.read.parquet(source).withColumn(
        "rain_slope_danger", rain_slope_danger
    )
    first_forest = fit_forest(
        training_matrix(spark, awkward_dir), "plot_id", forest_settings[0]
    )
    expected = with_scores(plots, first_forest).select(
        "plot_id", F.isnotnull("probability"), "probability", "prediction"
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_scenario_alerts(spark, tiny_dir, run_with_crash):
    expected = [
        (scenario.name, *day)
        for day in rainfall.rolling_antecedent_rain(spark, tiny_dir).dropna().collect()
        for scenario in study.SCENARIOS
        if day.rainfall >= scenario.rainfall
        and round(day.rainfall_3d_cum, 6) >= scenario.rainfall_3d_cum
    ]
    assert expected
    job = partial(deliveries.stream_scenario_alerts, data_dir=tiny_dir)
    assert_same_rows(run_with_crash(job, f"{tiny_dir}/rain_cells.parquet"), expected)


@pytest.mark.parametrize(
    ("spell", "scenarios"),
    [
        ([11.55, 22.74, 46.03, 81.56], ["storm_2013"]),
        ([116.52, 35.74, 20.93, 109.69], ["storm_2013", "storm_2025"]),
    ],
)
def test_late_reading_triggers_alert_exactly_once(data_with, deliver, spell, scenarios):
    header = {"variable_name": "rf", "dimension_names": ["t", "lat", "lon"]}
    data_dir = data_with(
        rain_files=[
            {"file_id": 1, "file_name": "2020.nc", "time_units": "2020-07-01", **header}
        ],
        rain_cells=[
            {"file_id": 1, "time_offset": offset, "lat": 1.0, "lon": 2.0, "rain_mm": mm}
            for offset, mm in enumerate(spell)
        ],
    )
    job = partial(deliveries.stream_scenario_alerts, data_dir=data_dir)
    source = f"{data_dir}/rain_cells.parquet"
    assert deliver(job, source, slice(0, 0)).isEmpty()
    assert deliver(job, source, slice(1, 4)).isEmpty()
    alerts = [
        (name, date(2020, 7, 4), 1.0, 2.0, spell[3], sum(spell[:3]))
        for name in scenarios
    ]
    assert_same_rows(deliver(job, source, slice(0, 1)), alerts)
    assert_same_rows(deliver(job, source, slice(0, 4)), alerts)


def test_vegetation_index(spark, awkward_dir, run_with_crash):
    job = partial(deliveries.stream_vegetation_index, data_dir=awkward_dir)
    result = run_with_crash(job, f"{awkward_dir}/scene_pixels.parquet")
    medians = terrain.median_composite(spark, awkward_dir)
    expected = medians.join(
        terrain.vegetation_index(spark, awkward_dir), study.PIXEL_KEY
    )
    assert_same_rows(result, expected.select(*result.columns))


@pytest.mark.parametrize("job", STREAMS)
def test_empty_landing_dir_returns_no_rows(spark, tiny_dir, tmp_path, out_dir, job):
    (tmp_path / "landing").mkdir()
    available_args = {
        "data_dir": tiny_dir,
        "out_dir": out_dir,
        "settings": SMALL_FOREST_SETTINGS,
    }
    kwargs = {
        name: available_args[name]
        for name in inspect.signature(job).parameters
        if name in available_args
    }
    assert job(spark, f"{tmp_path}/landing", **kwargs).collect() == []


def test_vegetation_index_reads_only_affected_tile_partitions(
    data_with, deliver, out_dir
):
    data_dir = data_with(
        scenes=[
            {"scene_id": n, "acquired_at": datetime(2020, 1, 1), "cloud_cover": 0.0}
            for n in (1, 2)
        ],
        scene_pixels=[
            {"scene_id": scene, "pixel_row": 0, "pixel_col": col, "sr_b4": red}
            for scene, col, red in ((1, 0, 10), (1, -1, 20), (2, 0, 30))
        ],
    )
    job = partial(deliveries.stream_vegetation_index, data_dir=data_dir)
    deliver(job, f"{data_dir}/scene_pixels.parquet", slice(0, 2))
    corrupt_files(out_dir, "delivered_pixels/*/part=-1")
    composite = deliver(job, f"{data_dir}/scene_pixels.parquet", slice(2, 3))
    assert collect_sorted_rows(
        composite.select("pixel_col", "observations", "median_b4")
    ) == [
        (-1, 1, 20.0),
        (0, 2, 20.0),
    ]


def test_scenario_alerts_read_only_affected_month_partitions(
    data_with, deliver, out_dir
):
    cells = [
        {"file_id": 1, "time_offset": offset, "lat": 1.0, "lon": 2.0, "rain_mm": 90.0}
        for offset in (75, 29, 31, 32, 30)
    ]
    data_dir = data_with(rain_files=[RAIN_FILE], rain_cells=cells)
    job = partial(deliveries.stream_scenario_alerts, data_dir=data_dir)
    deliver(job, f"{data_dir}/rain_cells.parquet", slice(0, 4))
    corrupt_files(out_dir, "delivered_rain/*/part=202003")
    alerts = deliver(job, f"{data_dir}/rain_cells.parquet", slice(4, 5))
    assert collect_sorted_rows(alerts) == [
        ("storm_2013", date(2020, 2, 2), 1.0, 2.0, 90.0, 270.0)
    ]


def test_point_features_read_only_matching_tile_and_month_partitions(
    data_with, deliver, out_dir
):
    point = {
        "event_date": datetime(2020, 1, 20),
        "latitude": 0.0,
        "longitude": 0.0,
        "label": 1,
    }
    data_dir = data_with(
        survey_points=[{"point_id": n, **point} for n in (1, 2)],
        dem_pixels=[
            {"pixel_row": 0, "pixel_col": col, "elevation": 7} for col in (0, 300)
        ],
        rain_files=[RAIN_FILE],
        rain_cells=[
            {
                "file_id": 1,
                "time_offset": offset,
                "lat": 1.0,
                "lon": 2.0,
                "rain_mm": 4.0,
            }
            for offset in (19, 200)
        ],
    )
    job = partial(deliveries.stream_point_features, data_dir=data_dir)
    deliver(job, f"{data_dir}/survey_points.parquet", slice(0, 1))
    corrupt_files(out_dir, "terrain_*/*/tile=1")
    corrupt_files(out_dir, "rain_*/readings/*/period=202007")
    points = deliver(job, f"{data_dir}/survey_points.parquet", slice(1, 2))
    actual = collect_sorted_rows(
        points.select("point_id", "elevation", "rainfall", "rainfall_3d_cum")
    )
    assert actual == [(1, 7.0, 4.0, 12.0), (2, 7.0, 4.0, 12.0)]


def test_upsert_keeps_latest_row_per_key_including_null_keys(spark, table, out_dir):
    for batch_id, rows in enumerate(
        [[(1, 1), (2, 1), (None, 1)], [(1, None), (None, 2)]]
    ):
        updates = table(rows, CHANGE_SCHEMA)
        deliveries.upsert(updates, batch_id, out_dir, ["key"])
    current_rows = deliveries.read_current_rows(spark, out_dir, updates.schema, ["key"])
    assert_same_rows(current_rows, [(1, None), (2, 1), (None, 2)])


def test_uncommitted_upsert_is_not_visible(spark, table, out_dir):
    for batch_id in range(2):
        updates = table([(1, batch_id)], CHANGE_SCHEMA)
        deliveries.upsert(updates, batch_id, out_dir, ["key"])
    max(Path(out_dir).glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(
        deliveries.read_current_rows(spark, out_dir, updates.schema, ["key"])
    ) == [(1, 0)]


def test_upserts_are_compacted_per_partition(spark, table, out_dir, monkeypatch):
    monkeypatch.setattr(deliveries, "COMPACTION_BATCHES", 3)
    for batch_id, key in enumerate([10, 0, 1, 0, 1, 0, 1]):
        updates = table([(key, batch_id)], CHANGE_SCHEMA)
        deliveries.upsert(
            updates, batch_id, out_dir, ["key"], F.floor(F.col("key") / 10)
        )
    assert deliveries.read_partitions(spark, out_dir, updates.schema).count() == 4
    assert len(list(Path(out_dir).glob("*/part=1"))) == 1
    current_rows = deliveries.read_current_rows(spark, out_dir, updates.schema, ["key"])
    assert collect_sorted_rows(current_rows) == [(0, 5), (1, 6), (10, 0)]


def test_compaction_after_small_batch_is_parallelized(spark, out_dir, monkeypatch):
    monkeypatch.setattr(deliveries, "COMPACTION_BATCHES", 2)
    monkeypatch.setattr(deliveries, "ROWS_PER_FILE", 1000)
    for batch_id, size in enumerate([10_000, 5]):
        deliveries.upsert(spark.range(size), batch_id, out_dir, ["id"])
    files = list(Path(out_dir).glob("write=000001/part=0/is_whole=true/*.parquet"))
    assert len(files) > 10 and spark.read.parquet(*map(str, files)).count() == 10_000
