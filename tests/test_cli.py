import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scarpline import study
from scarpline.cli import main
from scarpline.plans.catalog import clean_events
from scarpline.plans.features import FEATURE_SCHEMA, catalog_to_training_csv
from scarpline.plans.terrain import compute_study_bounds
from scarpline.sources.csv_files import CSV_EXPORT_OPTIONS
from scarpline.sources.folders import get_latest_folder
from tests.brute_force import pairwise_distances
from tests.compare import collect_sorted_rows

SMALL_FOREST_ARGS = ["--trees", "2", "--bins", "8", "--fitted-rows", "60"]


def test_query_prints_results_or_exports_csv(spark, tiny_dir, tmp_path, capsys):
    assert main(["query", "rain_year_files", "--data", tiny_dir]) == 0
    assert "no_file" in capsys.readouterr().out
    assert (
        main(
            ["query", "clean_events", "--data", tiny_dir, "--to-csv", f"{tmp_path}/csv"]
        )
        == 0
    )
    exported = spark.read.csv(f"{tmp_path}/csv", header=True)
    assert exported.count() == clean_events(spark, tiny_dir).count()


def test_job_applies_command_line_options(spark, tiny_dir, tmp_path):
    arguments = ["job", "rain_archive_load", "--data", tiny_dir, "--out", str(tmp_path)]
    assert main([*arguments, "--years", "1990", "1991"]) == 1
    assert main([*arguments, "--years", "2019", "2020"]) == 0
    assert {path.name for path in tmp_path.glob("*/*/year=*")} == {
        "year=2019",
        "year=2020",
    }


def test_storm_risk_maps_accepts_custom_storms_and_map_step(
    spark, tiny_dir, tmp_path, out_dir, stored
):
    storms_csv = tmp_path / "storms.csv"
    storms_csv.write_text("name,rainfall,rainfall_3d_cum\ndeluge,250,600\n")
    arguments = [
        "job",
        "storm_risk_maps",
        "--data",
        tiny_dir,
        "--out",
        out_dir,
        *SMALL_FOREST_ARGS,
    ]
    arguments += ["--storms-csv", str(storms_csv), "--map-step", "0.04"]
    assert main(arguments) == 0
    cells = stored("risk_maps").toPandas()
    assert set(cells.scenario) == {"deluge"}
    assert len(cells) == stored("map_grid_4px_*").count()
    assert set(cells.risk_class) & set(study.RISK_COLOURS)

    storms_csv.write_text("name,rainfall,rainfall_3d_cum\ntwice,1,2\ntwice,3,4\n")
    assert main(arguments) == 2


def test_training_csv_uses_custom_sampling_settings(
    spark, tiny_dir, tmp_path, out_dir, stored
):
    south, north, west, east = compute_study_bounds(
        spark.read.parquet(f"{tiny_dir}/dem_pixels.parquet")
    )
    box = [south, (south + north) / 2, west, east]
    path_args = ["--data", tiny_dir, "--out", out_dir]
    sampling_args = [
        "--ratio",
        "2",
        "--buffer",
        "0.011",
        "--seed",
        "5",
        "--box",
        *map(str, box),
    ]
    assert main(["job", "catalog_to_training_csv", *path_args, *sampling_args]) == 0

    points = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("*/training_points_csv/*/*.csv")))
    )
    negatives, positives = (
        rows[["latitude", "longitude"]] for _, rows in points.groupby("label")
    )
    assert list(points.point_id) == list(
        range(3 * clean_events(spark, tiny_dir).count())
    )
    assert (
        len(negatives) == 2 * len(positives)
        and negatives.latitude.between(*box[:2]).all()
    )
    assert (
        0.011
        <= pairwise_distances(negatives.to_numpy(), positives.to_numpy()).min()
        < 0.05
    )

    # Sampling is deterministic for the same settings, and the CSV export is lossless.
    recomputed = catalog_to_training_csv(
        spark, tiny_dir, ratio=2, buffer=0.011, seed=5, box=box
    )
    complete_rows = collect_sorted_rows(
        recomputed.where(F.col("complete")).drop("event_id", "complete")
    )
    features_path = get_latest_folder(spark, f"{out_dir}/feature_table_csv")
    loaded = (
        spark.read.options(**CSV_EXPORT_OPTIONS)
        .schema(FEATURE_SCHEMA)
        .csv(features_path)
    )
    assert collect_sorted_rows(loaded.drop("point_id")) == complete_rows

    training_args = ["--training-csv", features_path, *SMALL_FOREST_ARGS]
    assert main(["job", "train_and_evaluate", *path_args, *training_args]) == 0
    metrics = stored("model_metrics").collect()
    assert sum(row.value for row in metrics if row.metric == "confusion") == len(
        complete_rows
    )


def test_stream_processes_available_data_and_terminates(spark, tiny_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{tiny_dir}/slide_reports.parquet", landing_dir)
    assert (
        main(
            [
                "stream",
                "clean_events",
                "--landing",
                str(landing_dir),
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/clean_events")
    assert output_df.count() == clean_events(spark, tiny_dir).count()


def test_staged_job_fails_when_upstream_output_is_missing(
    spark, tiny_dir, tmp_path, caplog
):
    arguments = [
        "job",
        "train_and_evaluate",
        "--data",
        tiny_dir,
        "--out",
        str(tmp_path),
    ]
    assert main([*arguments, "--staged", "--trees", "5"]) == 2
    assert "feature_table; run the job that writes it" in caplog.text


def test_missing_table_or_column_is_logged(table, tmp_path, caplog):
    arguments = ["query", "slope_aspect", "--data", str(tmp_path)]
    assert main(arguments) == 2
    assert "dem_pixels.parquet" in caplog.text
    table([(1, 2)], "pixel_row int, pixel_col int").write.parquet(
        f"{tmp_path}/dem_pixels.parquet"
    )
    assert main(arguments) == 2
    assert "`elevation`" in caplog.text


@pytest.mark.parametrize(
    ("kind", "name"),
    [("job", "build_map_grid"), ("query", "hillshade"), ("stream", "score_plots")],
)
def test_help_lists_commands(kind, name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([kind, "--help"])
    assert name in capsys.readouterr().out
