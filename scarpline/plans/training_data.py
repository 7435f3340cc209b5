"""Validate and prepare labelled training data: imputation, class weights, folds and sampling."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline import study
from scarpline.operators.ordering import exact_medians, add_row_numbers
from scarpline.plans.features import POINT_COLUMNS, is_complete
from scarpline.sources.csv_files import read_csv_text
from scarpline.sources.folders import next_version_folder, new_scratch_path
from scarpline.study import MEASURED_FEATURES, MODEL_FEATURES

log = logging.getLogger(__name__)


def read_feature_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read labelled rows from CSV files, keeping the feature and ID columns found in the header.

    Columns are matched by name, in any order, and unknown ones are ignored. Feature values that
    are not finite numbers become null. Every row must have a ``label`` of 0 or 1.
    """
    raw_df = read_csv_text(spark, csv_path)
    if "label" not in raw_df.columns:
        raise ValueError(f"{csv_path} lacks the required column label.")
    label = F.col("label").try_cast("double")
    if invalid_count := raw_df.filter(~label.isin(0, 1).eqNullSafe(True)).count():
        raise ValueError(
            f"{invalid_count} rows of {csv_path} have a label other than 0 or 1."
        )

    typed_cols = {
        "plot_id": F.col("plot_id").try_cast("bigint"),
        "point_id": F.col("point_id").try_cast("bigint"),
        "event_date": F.col("event_date").try_cast("timestamp_ntz"),
        "label": label.cast("int"),
    }
    for name in ("latitude", "longitude", *MEASURED_FEATURES):
        value = F.col(name).try_cast("double")
        typed_cols[name] = F.when(F.abs(value) < math.inf, value)
    return raw_df.select(
        *(typed_cols[name].alias(name) for name in typed_cols if name in raw_df.columns)
    )


def ensure_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """Return the labelled rows with a unique key column, and its name: ``plot_id`` or ``row_id``.

    Sampled and surveyed points use separate ID sequences, so ``point_id`` alone is not unique.
    Points ingested twice, for example by both stage two and the stream, are deduplicated. Rows
    without ID columns are all kept.
    """
    if "plot_id" in df.columns:
        return df, "plot_id"
    if set(POINT_COLUMNS) <= set(df.columns):
        df = df.dropDuplicates(list(POINT_COLUMNS))
        order_by = POINT_COLUMNS
    else:
        order_by = df.columns
    return add_row_numbers(df, order_by, "row_id"), "row_id"


def build_model_input(
    df: DataFrame, key_col: str, wanted: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select ``key_col``, ``label`` and the ``wanted`` features, dropping incomplete rows.

    Derives the ``rain_slope_danger`` interaction feature, since saturated ground matters more on
    steeper slopes. Missing feature columns are logged as a warning and skipped.
    """
    if {"rainfall_3d_cum", "slope"} <= set(df.columns):
        df = df.withColumn(
            "rain_slope_danger", F.col("rainfall_3d_cum") * F.col("slope")
        )
    features = [name for name in wanted if name in df.columns]
    if not features:
        raise ValueError(
            f"The training table has none of the features {', '.join(wanted)}."
        )
    if missing := [name for name in wanted if name not in features]:
        log.warning(
            "The training table lacks %s; using the other features.", ", ".join(missing)
        )
    return df.filter(is_complete(features)).select(key_col, "label", *features)


def training_matrix(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Build the model input from complete plots, adding rainfall times slope as a tenth feature."""
    return build_model_input(
        spark.read.parquet(f"{data_dir}/field_plots.parquet"), "plot_id", wanted
    )


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, zeros and the mean per label and feature, plus plots dropped as incomplete."""
    profiles = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("plots"),
            F.count_if(F.isnull(name)).alias("missing"),
            F.count_if(F.col(name) == 0).alias("zeros"),
            F.avg(name).alias("mean_value"),
        )
        for name in MEASURED_FEATURES
    ]
    return (
        spark.read.parquet(f"{data_dir}/field_plots.parquet")
        .groupBy("label")
        .agg(
            F.array(*profiles).alias("profiles"),
            F.count_if(~is_complete()).alias("dropped"),
        )
        .select("label", F.inline("profiles"), "dropped")
        .withColumn("dropped_percent", 100 * F.col("dropped") / F.col("plots"))
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null features with exact column medians instead of dropping incomplete plots.

    ``filled`` is the number of imputed values in each row. An all-null column stays null.
    """
    plots = spark.read.parquet(f"{data_dir}/field_plots.parquet")
    medians = exact_medians(plots, MEASURED_FEATURES)
    imputed_count = sum((F.isnull(name).cast("int") for name in medians), F.lit(0))
    plots_with_counts = plots.select(
        "plot_id", "label", *MEASURED_FEATURES, imputed_count.alias("filled")
    )
    return plots_with_counts.fillna(medians)


def compute_class_weights(training_df: DataFrame) -> DataFrame:
    """Count ``plots`` per ``label`` and compute the row ``weight`` that balances the classes."""
    return (
        training_df.groupBy("label")
        .agg(F.count("*").alias("plots"))
        .agg(
            F.collect_list(F.struct("label", "plots")).alias("both_labels"),
            F.avg("plots").alias("even_share"),
        )
        .select(F.inline("both_labels"), "even_share")
        .select(
            "label", "plots", (F.col("even_share") / F.col("plots")).alias("weight")
        )
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plot counts and class weights per label, to compensate for landslides being rare."""
    return compute_class_weights(training_matrix(spark, data_dir))


def with_folds(df: DataFrame, key_col: str, seed: int = study.SEED) -> DataFrame:
    """Add a random, 1-based ``fold``. Within each ``label``, fold sizes differ by at most one.

    Rows are ordered by label, then by a seeded hash of the key, and assigned round-robin.
    """
    numbered = add_row_numbers(
        df, ["label", F.xxhash64(F.lit(f"{seed}:fold"), key_col), key_col], "fold"
    )
    return numbered.withColumn(
        "fold", (F.col("fold") % study.NUM_FOLDS + 1).cast("int")
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = study.SEED
) -> DataFrame:
    """Randomly assign the training rows to five folds, stratified by label."""
    return with_folds(
        training_matrix(spark, data_dir).select("plot_id", "label"), "plot_id", seed
    )


def sample_rows_to_explain(
    df: DataFrame, key_col: str, seed: int = study.SEED
) -> DataFrame:
    """Return a deterministic uniform sample of exactly 300 rows, or all rows if there are fewer."""
    return df.orderBy(F.xxhash64(F.lit(f"{seed}:sample"), key_col), key_col).limit(
        study.EXPLAIN_SAMPLE_SIZE
    )


def explanation_sample(
    spark: SparkSession, data_dir: str, seed: int = study.SEED
) -> DataFrame:
    """Return the deterministic sample of training rows used for model explanations."""
    return sample_rows_to_explain(training_matrix(spark, data_dir), "plot_id", seed)


def seeded_shuffle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = study.SEED,
) -> DataFrame:
    """Write the survey points to ``shuffled_points`` in a reproducible random order.

    Reading the output files in filename order yields the rows sorted by ``position``.
    """
    points = spark.read.parquet(f"{data_dir}/survey_points.parquet")
    order_by = [F.xxhash64(F.lit(f"{seed}:shuffle"), "point_id"), "point_id"]
    output_path = next_version_folder(
        spark, f"{out_dir or new_scratch_path(spark)}/shuffled_points"
    )
    add_row_numbers(points, order_by, "position").write.parquet(output_path)
    return spark.read.parquet(output_path).select("point_id", "label", "position")
