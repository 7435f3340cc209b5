"""Tests for feature jobs with missing rainfall. Output rows are checked against SQL elsewhere."""

from pathlib import Path

from scarpline import study
from scarpline.plans import catalog, features
from tests.awkward_tables import STUDY_REGION
from tests.compare import collect_sorted_rows


def test_handles_catalog_that_predates_rainfall_data(
    spark, data_with, out_dir, stored, caplog
):
    report = {
        "event_date": "1990-07-01",
        "latitude": 28.8,
        "longitude": 77.7,
        **STUDY_REGION,
    }
    data_dir = data_with(slide_reports=[{**report, "event_id": n} for n in range(20)])

    assert catalog.check_recent_events(spark, data_dir, out_dir).isEmpty()
    assert "no event from 2020 to 2024" in caplog.text
    assert features.match_rain_by_year(spark, data_dir, out_dir).isEmpty()
    assert stored("events_template").count() == 20
    assert not Path(out_dir, "events_with_rainfall").exists()
    assert features.enrich_catalog(spark, data_dir, out_dir).isEmpty()
    assert "not the cube of a named year" in caplog.text
    assert not features.enrich_catalog(
        spark, data_dir, out_dir, demo_dates=True
    ).isEmpty()
    assert "source_link" in stored("enriched_events").columns


def test_rain_features_default_to_zero_without_rainfall_files(
    spark, data_with, out_dir, caplog
):
    data_dir = data_with(rain_files=None, rain_cells=None)
    features_df = features.build_feature_table(spark, data_dir, out_dir)
    assert collect_sorted_rows(features_df.select(*study.RAIN_FEATURES).distinct()) == [
        (0.0, 0.0)
    ]
    for message in (
        "no usable rainfall file",
        "0 at every point",
        "outside 2008-2025",
        "Dropped",
    ):
        assert message in caplog.text
