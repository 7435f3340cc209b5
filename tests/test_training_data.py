import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scarpline.plans import training_data
from tests.compare import assert_same_rows, collect_sorted_rows


def test_folds_are_balanced_and_independent_of_id_order(spark, as_if_large):
    labelled_df = spark.range(1003).withColumn(
        "label", (F.col("id") % 6 == 0).cast("int")
    )
    folds_pdf = training_data.with_folds(labelled_df, "id").toPandas().sort_values("id")
    for _, group in folds_pdf.groupby("label"):
        fold_sizes = group.fold.value_counts()
        assert sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
        assert fold_sizes.max() - fold_sizes.min() <= 1
        assert (group.fold.diff() % 5).value_counts(normalize=True).max() < 0.35


@pytest.mark.parametrize(
    ("draw", "name"),
    [
        (training_data.stratified_folds, "field_plots"),
        (training_data.explanation_sample, "field_plots"),
        (training_data.seeded_shuffle, "survey_points"),
    ],
)
def test_sampling_depends_on_seed_not_partitioning(
    spark, small_dir, tmp_path, draw, name
):
    source_df = spark.read.parquet(f"{small_dir}/{name}.parquet")
    source_df.repartition(7).sortWithinPartitions("label").write.parquet(
        f"{tmp_path}/{name}.parquet"
    )
    baseline = collect_sorted_rows(draw(spark, small_dir))
    assert collect_sorted_rows(draw(spark, str(tmp_path))) == baseline
    assert collect_sorted_rows(draw(spark, small_dir, seed=1)) != baseline


@pytest.mark.parametrize(
    ("slopes", "expected"),
    [
        ([1.0, None, 4.0], [(1.0, None, 0), (2.5, None, 1), (4.0, None, 0)]),
        ([None], [(None, None, 0)]),
    ],
)
def test_all_null_column_is_not_imputed(spark, data_with, slopes, expected):
    data_dir = data_with(field_plots=[{"slope": slope} for slope in slopes])
    imputed_df = training_data.impute_medians(spark, data_dir)
    assert_same_rows(imputed_df.select("slope", "twi", "filled"), expected)


def test_every_training_row_is_assigned_a_fold(spark, awkward_dir):
    folds_df = training_data.stratified_folds(spark, awkward_dir)
    matrix_df = training_data.training_matrix(spark, awkward_dir)
    assert collect_sorted_rows(folds_df.drop("fold")) == collect_sorted_rows(
        matrix_df.select("plot_id", "label")
    )


def test_explanation_sample_is_capped_at_300_rows(spark, tiny_dir, small_dir):
    sample = collect_sorted_rows(training_data.explanation_sample(spark, small_dir))
    matrix = collect_sorted_rows(training_data.training_matrix(spark, small_dir))
    assert len(set(sample) & set(matrix)) == len(sample) == 300
    assert len(set(sample) & set(matrix[: len(matrix) // 2])) == pytest.approx(
        150, abs=35
    )
    all_rows = collect_sorted_rows(training_data.training_matrix(spark, tiny_dir))
    assert (
        collect_sorted_rows(training_data.explanation_sample(spark, tiny_dir))
        == all_rows
    )


def test_shuffled_points_are_written_in_position_order(
    spark, tiny_dir, tmp_path, as_if_large
):
    points_pdf = training_data.seeded_shuffle(spark, tiny_dir, str(tmp_path)).toPandas()
    files = sorted(tmp_path.glob("shuffled_points/*/*.parquet"))
    written_positions = np.concatenate(
        [pq.ParquetFile(path).read()["position"] for path in files]
    )
    assert len(files) > 1
    assert written_positions.tolist() == list(range(len(points_pdf)))
    assert (
        points_pdf.corr("spearman").position.drop("position").abs().max()
        < 4 / len(points_pdf) ** 0.5
    )
