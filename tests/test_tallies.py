from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scarpline.operators.tallies import ObservedMetrics
from scarpline.plans import catalog, features
from tests.compare import collect_sorted_rows


@pytest.fixture
def passes(spark, monkeypatch):
    """Patch a module function to count its output rows in an accumulator, including recomputations."""

    def instrument(module, name: str):
        row_counter = spark.sparkContext.accumulator(0)
        original = getattr(module, name)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        def wrapper(*args, **kwargs):
            df = original(*args, **kwargs)
            return df.mapInArrow(count_rows, df.schema)

        monkeypatch.setattr(module, name, wrapper)
        return row_counter

    return instrument


@pytest.mark.parametrize(("size", "mean"), [(10, 4.5), (0, None)])
def test_observed_metrics_include_rows_filtered_downstream(spark, out_dir, size, mean):
    metrics = ObservedMetrics(
        spark.range(size), {"rows": F.count("*"), "mean": F.avg("id")}
    )
    metrics.rows.filter("id > 7").write.parquet(out_dir)
    assert metrics.totals == {"rows": size, "mean": mean}
    assert collect_sorted_rows(metrics.as_row()) == [(size, mean)]


def test_catalog_is_parsed_once(spark, tmp_path, passes):
    header = ",".join(catalog.REQUIRED_COLUMNS)
    Path(tmp_path, "a.csv").write_text(
        f"{header}\n" + "2020-01-01,1,2,Land,Hills\n" * 5
    )
    row_counter = passes(catalog, "read_csv_text")
    assert (
        catalog.catalog_csv_load(spark, f"{tmp_path}/a.csv").count()
        == row_counter.value
        == 5
    )


def test_features_are_computed_once_for_table_and_quality_report(
    spark, tiny_dir, out_dir, passes
):
    row_counter = passes(features, "point_features")
    valid_count = features.build_feature_table(spark, tiny_dir, out_dir).count()
    (quality,) = features.feature_table_quality(spark, tiny_dir, out_dir).collect()
    assert quality.points == row_counter.value == valid_count + quality.dropped
    assert quality.slides + quality.safe == valid_count


def test_quality_report_on_empty_input(spark, data_with):
    (quality,) = features.feature_table_quality(
        spark, data_with(survey_points=[])
    ).collect()
    assert set(quality) == {0, None}
