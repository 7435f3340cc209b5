import math
from dataclasses import replace
from itertools import combinations
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from scarpline.plans import forest as forest_plan
from scarpline.plans.features import build_feature_table
from scarpline.plans.forest import (
    Forest,
    ForestSettings,
    bootstrap_count,
    cross_validate,
    explain,
    fit_forest,
    forest_cross_validation,
    forest_fit_predict,
    forest_importances,
    forest_out_of_bag,
    extract_tree_nodes,
    out_of_bag,
    rank_importances,
    score_survey_points,
    shap_summary,
    shap_values,
    train_and_evaluate,
    with_scores,
)
from scarpline.plans.training_data import training_matrix
from scarpline.study import MEASURED_FEATURES
from tests.brute_force import pairwise_auc, reference_forest
from tests.compare import assert_same_rows, collect_sorted_rows

FEATURES = ["strong", "weak", "noise", "constant"]
SMALL_FOREST_SETTINGS = ForestSettings(trees=12, groves=2, max_depth=6)


@pytest.fixture(scope="module")
def plots() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    features_pdf = pd.DataFrame(
        {name: rng.normal(size=600).round(1) for name in FEATURES}
    )
    risk_score = 2 * features_pdf.strong + features_pdf.weak + rng.normal(size=600)
    return features_pdf.assign(
        constant=1.0, id=range(600), label=(risk_score > 2).astype("int32")
    )


@pytest.fixture(scope="module")
def matrix(spark, plots):
    return spark.createDataFrame(pa.Table.from_pandas(plots))


@pytest.fixture(scope="module")
def forest(matrix):
    return fit_forest(matrix, "id", SMALL_FOREST_SETTINGS)


def test_node_table_scores_and_importances_match_spark_ml(spark, matrix):
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        matrix
    )
    assembled_df = assembled_df.withColumn("weight", F.col("label") * 3.0 + 1.0)
    model = RandomForestClassifier(
        numTrees=9, maxDepth=9, weightCol="weight", seed=1
    ).fit(assembled_df)
    forest = Forest(
        extract_tree_nodes(spark, model, 0).withMetadata("feature", {"names": FEATURES})
    )

    expected_df = model.transform(assembled_df).select(
        "id", vector_to_array("probability")[1]
    )
    assert_same_rows(
        with_scores(matrix, forest).select("id", "probability"), expected_df
    )
    importances_df = rank_importances(forest).select("feature", "importance")
    assert_same_rows(importances_df, zip(FEATURES, model.featureImportances.toArray()))


def test_importances_rank_features_by_signal_strength(forest):
    ranked = rank_importances(forest).collect()
    assert [row.feature for row in ranked] == FEATURES
    assert [(row.position, row.top_three) for row in ranked] == [
        (n, n < 4) for n in (1, 2, 3, 4)
    ]
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert ranked[-1].importance == 0


def test_class_weights_are_balanced(forest):
    roots = forest.nodes.where(F.col("node") == 0).toPandas()
    assert len(roots) == forest.size == SMALL_FOREST_SETTINGS.trees
    assert roots.share.mean() == pytest.approx(0.5, abs=0.04)
    assert roots.share.nunique() == SMALL_FOREST_SETTINGS.trees


@pytest.mark.parametrize("shared_draws", [False, True])
def test_every_leaf_has_at_least_five_distinct_rows(matrix, plots, shared_draws):
    nodes_df = fit_forest(
        matrix, "id", ForestSettings(trees=20, groves=2), shared_draws
    ).nodes
    for _, tree in nodes_df.toPandas().groupby(["grove", "tree"]):
        unvisited = {node.node: node for node in tree.itertuples()}
        stack = [(0, plots[FEATURES].to_numpy())]
        while stack:
            node_id, rows = stack.pop()
            node = unvisited.pop(node_id)
            assert len(rows) >= 5
            assert (node.gain == 0) == (node.left == node_id)
            if node.left != node_id:
                left_mask = rows[:, node.feature] <= node.threshold
                stack += [(node.left, rows[left_mask]), (node.right, rows[~left_mask])]
        assert len(tree) > 1 and not unvisited


def test_tree_depth_adapts_to_data_and_logs_when_capped(table, caplog):
    # Labels alternate in bands along x, so each split can only separate the outermost band.
    banded_df = table(
        [(n, n // 8 % 2, n // 8.0) for n in range(480)], "id int, label int, x double"
    )
    nodes = fit_forest(
        banded_df, "id", ForestSettings(trees=10, groves=1)
    ).nodes.toPandas()
    depths = dict.fromkeys(zip(nodes.tree, nodes.node), 0)
    for node in nodes.query("left != node").sort_values("node").itertuples():
        for child in (node.left, node.right):
            depths[node.tree, child] = depths[node.tree, node.node] + 1
    assert max(depths.values()) > 15
    fit_forest(banded_df, "id", ForestSettings(trees=10, groves=1, max_depth=2))
    assert "stopped growing at depth 2." in caplog.text


def test_max_fitted_rows_samples_training_data_but_scores_and_explains_all_rows(
    matrix, caplog
):
    settings = replace(SMALL_FOREST_SETTINGS, max_fitted_rows=150)
    forest = fit_forest(matrix, "id", settings)
    assert "a sample of 150 of the 600 labelled rows" in caplog.text
    roots = forest.nodes.where(F.col("node") == 0).toPandas()
    assert (roots.cover.mean(), roots.share.mean()) == pytest.approx(
        (150, 0.5), rel=0.1
    )
    assert collect_sorted_rows(
        fit_forest(matrix.repartition(3), "id", settings).nodes
    ) == collect_sorted_rows(forest.nodes)

    scored = with_scores(matrix, forest).dropna().toPandas()
    assert len(scored) == 600 and pairwise_auc(scored.label, scored.probability) > 0.88
    assert explain(matrix, "id", forest).dropna().count() == 600 * len(FEATURES)


def test_rejects_duplicate_keys_and_oversized_forests(matrix, forest, monkeypatch):
    duplicate_key_df = matrix.withColumn("id", F.col("id") % 599)
    with pytest.raises(ValueError, match="their own id"):
        fit_forest(duplicate_key_df, "id", SMALL_FOREST_SETTINGS)
    with pytest.raises(ValueError, match="their own id"):
        explain(duplicate_key_df, "id", forest)
    monkeypatch.setattr("scarpline.plans.forest.MOST_NODES", 10)
    with pytest.raises(ValueError, match="too large to broadcast"):
        with_scores(matrix, Forest(forest.nodes))


def test_fit_is_independent_of_partitioning_and_row_order(matrix, forest):
    refitted = fit_forest(
        matrix.repartition(5).sortWithinPartitions("noise"), "id", SMALL_FOREST_SETTINGS
    )
    assert collect_sorted_rows(refitted.nodes) == collect_sorted_rows(forest.nodes)


def test_saved_forest_resolves_features_by_name(spark, matrix, forest, tmp_path):
    forest.nodes.write.parquet(f"{tmp_path}/forest")
    loaded = Forest(spark.read.parquet(f"{tmp_path}/forest"))
    reordered_df = with_scores(matrix.select(*reversed(matrix.columns)), loaded)
    expected_df = with_scores(matrix, forest)
    assert collect_sorted_rows(
        reordered_df.select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_null_feature_returns_null_score(matrix, forest):
    null_feature_df = matrix.where(F.col("id") < 2).withColumn(
        "weak", F.nullifzero("id")
    )
    null_row, complete_row = (
        with_scores(null_feature_df, forest).orderBy("id").collect()
    )
    assert (null_row.probability, null_row.prediction) == (None, None)
    assert complete_row.prediction == (complete_row.probability > 0.5)


@pytest.mark.parametrize(("label", "rows"), [(0, 40), (1, 40), (1, 1)])
def test_single_class_training_data_always_predicts_that_class(matrix, label, rows):
    single_class_df = matrix.where(F.col("id") < rows).withColumn("label", F.lit(label))
    forest = fit_forest(single_class_df, "id", SMALL_FOREST_SETTINGS)
    assert {row.probability for row in with_scores(matrix, forest).collect()} == {label}
    assert {row.importance for row in rank_importances(forest).collect()} == {0}


def test_empty_training_data_returns_null_scores(matrix):
    forest = fit_forest(matrix.limit(0), "id", SMALL_FOREST_SETTINGS)
    assert {row.probability for row in with_scores(matrix, forest).collect()} == {None}


def test_cross_validation(matrix):
    scores, metrics = cross_validate(matrix, "id", SMALL_FOREST_SETTINGS)
    scores = scores.toPandas()
    assert sorted(scores.id) == list(range(600))
    for fold, fold_scores in scores.groupby("fold"):
        auc = metrics["fold_auc", str(fold)]
        assert auc == pytest.approx(
            pairwise_auc(fold_scores.label, fold_scores.probability)
        )
        assert set(fold_scores.fold_auc) == {auc}
    fold_aucs = scores.groupby("fold").fold_auc.first()
    assert metrics["auc_mean", "all"] > 0.88
    assert metrics["auc_std", "all"] == pytest.approx(fold_aucs.std(ddof=0))


def test_bootstrap_counts_are_independent_across_groves_and_seeds(spark):
    count_cols = [
        bootstrap_count("id", grove, seed) for grove, seed in ((0, 1), (1, 1), (0, 2))
    ]
    counts = (
        spark.range(20_000)
        .select(*count_cols)
        .toDF("first", "next", "reseeded")
        .toPandas()
    )
    assert counts.corr().to_numpy() == pytest.approx(np.eye(3), abs=0.03)
    assert list(counts.mean()) == pytest.approx([1] * 3, abs=0.03)
    assert list((counts == 0).mean()) == pytest.approx([1 / math.e] * 3, abs=0.015)


def test_out_of_bag(matrix):
    scores, accuracy = out_of_bag(matrix, "id", ForestSettings(trees=20, max_depth=6))
    scores = scores.toPandas()
    assert (scores.oob_probability.isna() == (scores.oob_trees == 0)).all()
    assert scores.oob_trees.mean() == pytest.approx(20 / math.e, rel=0.06)
    scored = scores.dropna()
    assert len(scored) > 0.97 * 600
    assert pairwise_auc(scored.label, scored.oob_probability) > 0.88
    assert accuracy == pytest.approx(
        ((scored.oob_probability > 0.5) == scored.label).mean()
    )


def test_held_out_auc_is_near_chance_for_random_labels(matrix):
    random_label_df = matrix.withColumn("label", F.pmod(F.hash("id"), F.lit(2)))
    overfit_settings = ForestSettings(trees=16, groves=4, min_leaf_rows=1, max_depth=12)
    train_scores = with_scores(
        random_label_df, fit_forest(random_label_df, "id", overfit_settings)
    ).toPandas()
    oob_scores = (
        out_of_bag(random_label_df, "id", overfit_settings)[0].toPandas().dropna()
    )
    assert pairwise_auc(train_scores.label, train_scores.probability) > 0.9
    assert pairwise_auc(oob_scores.label, oob_scores.oob_probability) < 0.6
    assert (
        cross_validate(random_label_df, "id", overfit_settings)[1]["auc_mean", "all"]
        < 0.6
    )


def coalition_value(
    trees: list[dict], row: np.ndarray, coalition: tuple[int, ...]
) -> float:
    """Return the forest's expected output, conditioned only on the features in the coalition."""

    def expected_value(tree: dict, node_id: int) -> float:
        node = tree[node_id]
        if node.left == node_id:
            return node.share
        if node.feature in coalition:
            return expected_value(
                tree, node.left if row[node.feature] <= node.threshold else node.right
            )
        return (
            sum(
                tree[c].cover * expected_value(tree, c) for c in (node.left, node.right)
            )
            / node.cover
        )

    return sum(expected_value(tree, 0) for tree in trees) / len(trees)


def test_contributions_match_brute_force_shapley_values(matrix, plots, forest):
    nodes_by_tree = forest.nodes.toPandas().groupby(["grove", "tree"])
    trees = [
        {node.node: node for node in tree.itertuples()} for _, tree in nodes_by_tree
    ]
    all_features = tuple(range(len(FEATURES)))
    expected = []
    for row_id, row in enumerate(plots[FEATURES].to_numpy()[:6]):
        for feature, name in enumerate(FEATURES):
            other_features = [other for other in all_features if other != feature]
            shapley_value = sum(
                (
                    coalition_value(trees, row, (*coalition, feature))
                    - coalition_value(trees, row, coalition)
                )
                / (len(FEATURES) * math.comb(len(other_features), size))
                for size in all_features
                for coalition in combinations(other_features, size)
            )
            base_and_probability = coalition_value(trees, row, ()), coalition_value(
                trees, row, all_features
            )
            expected.append(
                (row_id, name, row[feature], shapley_value, *base_and_probability)
            )
    assert_same_rows(explain(matrix.where(F.col("id") < 6), "id", forest), expected)


def test_explanations_are_additive_and_independent_of_block_size(
    matrix, forest, monkeypatch
):
    single_block_rows = collect_sorted_rows(explain(matrix, "id", forest))
    monkeypatch.setattr("scarpline.plans.forest.EXPLAINED_BLOCK_ROWS", 70)
    explanations_df = explain(matrix, "id", forest)
    assert collect_sorted_rows(explanations_df) == single_block_rows

    rows = explanations_df.toPandas()
    mean_abs_shap = (
        rows.contribution.abs()
        .groupby(rows.feature)
        .mean()
        .sort_values(ascending=False)
    )
    assert list(mean_abs_shap.index) == FEATURES
    assert (len(rows), mean_abs_shap["constant"]) == (600 * len(FEATURES), 0)
    totals = rows.base_value + rows.groupby("id").contribution.transform("sum")
    assert list(totals) == pytest.approx(list(rows.probability), abs=1e-9)


def test_explanations_are_consistent_with_scores(spark, tiny_dir, out_dir, stored):
    scores_df = forest_fit_predict(
        spark, tiny_dir, out_dir, SMALL_FOREST_SETTINGS
    ).select("plot_id", "probability")
    assert (
        Forest(stored("forest")).features
        == training_matrix(spark, tiny_dir).columns[2:]
    )
    explanations_df = shap_values(spark, tiny_dir, SMALL_FOREST_SETTINGS)
    assert collect_sorted_rows(
        explanations_df.select(*scores_df.columns).distinct()
    ) == collect_sorted_rows(scores_df)

    summary = (
        shap_summary(spark, tiny_dir, out_dir, SMALL_FOREST_SETTINGS)
        .toPandas()
        .sort_values("position")
    )
    assert collect_sorted_rows(stored("all_explanations")) == collect_sorted_rows(
        explanations_df
    )
    assert list(summary.plots) == [training_matrix(spark, tiny_dir).count()] * 10
    assert summary.mean_abs_contribution.is_monotonic_decreasing
    total = summary.base_value + summary.mean_contribution.sum()
    assert list(total) == pytest.approx(list(summary.mean_probability), abs=1e-9)


def test_validation_queries_cover_all_field_plots(spark, small_dir):
    plots = training_matrix(spark, small_dir).toPandas()
    cv_scores = forest_cross_validation(
        spark, small_dir, SMALL_FOREST_SETTINGS
    ).toPandas()
    oob_scores = forest_out_of_bag(
        spark, small_dir, replace(SMALL_FOREST_SETTINGS, trees=30)
    ).toPandas()
    for scores in (cv_scores, oob_scores):
        assert sorted(zip(scores.plot_id, scores.label)) == sorted(
            zip(plots.plot_id, plots.label)
        )
    oob_scores = oob_scores.dropna()
    cv_auc = pairwise_auc(cv_scores.label, cv_scores.probability)
    assert cv_auc > 0.85
    assert cv_auc == pytest.approx(
        pairwise_auc(oob_scores.label, oob_scores.oob_probability), abs=0.04
    )
    assert set(oob_scores.oob_accuracy) == {
        ((oob_scores.oob_probability > 0.5) == oob_scores.label).mean()
    }

    ranked = (
        forest_importances(spark, small_dir, SMALL_FOREST_SETTINGS)
        .toPandas()
        .sort_values("position")
    )
    assert sorted(ranked.feature) == sorted(plots.columns[2:])
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)


def test_default_forest_generalises_to_unseen_survey_points(spark, small_dir, caplog):
    scored = score_survey_points(spark, small_dir).toPandas()
    assert len(scored) == build_feature_table(spark, small_dir).count()
    assert pairwise_auc(scored.label, scored.probability) > 0.7
    assert "area under the ROC curve" in caplog.text


def test_default_forest_matches_reference_implementation(spark, small_dir):
    matrix = training_matrix(spark, small_dir)
    forest = fit_forest(matrix, "plot_id")
    scored = with_scores(matrix, forest).toPandas()
    values = scored[forest.features].to_numpy()
    probabilities, importances = reference_forest(
        values, scored.label.to_numpy(), values, trees=100
    )

    assert forest.size == 300
    assert (scored.probability - probabilities).abs().mean() < 0.04
    actual_importances = dict(
        rank_importances(forest).select("feature", "importance").collect()
    )
    assert actual_importances == pytest.approx(
        dict(zip(forest.features, importances)), abs=0.06
    )


def test_fit_stage_count_is_independent_of_tree_depth(matrix, stages_of):
    def count_stages(depth: int) -> int:
        settings = replace(SMALL_FOREST_SETTINGS, max_depth=depth, min_leaf_rows=1)
        return len(stages_of(lambda: fit_forest(matrix, "id", settings)))

    assert count_stages(30) == count_stages(1) < 12


def test_forest_size_does_not_load_groves(forest):
    lazy_forest = Forest(forest.nodes)
    assert lazy_forest.size == SMALL_FOREST_SETTINGS.trees
    assert "groves" not in vars(lazy_forest)


def test_checkpointed_trees_use_few_bytes_per_node(spark, matrix, forest):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    fitted = fit_forest(matrix, "id", ForestSettings(trees=20, min_leaf_rows=1))
    (new_checkpoint,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert (
        sum(file.stat().st_size for file in new_checkpoint.glob("part-*"))
        < 65 * fitted.nodes.count()
    )


def test_large_forest_is_collected_to_driver_one_grove_at_a_time(
    matrix, forest, monkeypatch
):
    expected = collect_sorted_rows(with_scores(matrix, forest))
    collected = []
    to_arrow = type(matrix).toArrow

    def spy_to_arrow(df) -> pa.Table:
        collected.append(to_arrow(df))
        return collected[-1]

    with monkeypatch.context() as patch:
        patch.setattr(type(matrix), "toArrow", spy_to_arrow)
        patch.setattr("scarpline.plans.forest.COLLECTED_NODES", 10)
        scored_df = with_scores(matrix, Forest(forest.nodes))
    assert [batch["grove"].unique().to_pylist() for batch in collected] == [[0], [1]]
    assert collect_sorted_rows(scored_df) == expected


@pytest.mark.parametrize("most_sets", [0, 3, 128])
def test_bitset_scoring_matches_row_wise_scoring(
    matrix, forest, monkeypatch, configure, most_sets
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 110})
    df = matrix.withColumn("copy", F.explode(F.lit([0, 1, 2]))).withColumns(
        {
            "weak": F.when(F.col("id") % 50 > 0, F.col("weak") + F.col("copy") / 20),
            "strong": F.when(F.col("copy") > 0, F.col("strong")).otherwise(1.5),
        }
    )
    monkeypatch.setattr(forest_plan, "FEWEST_ROWS_AS_SETS", math.inf)
    row_wise_scores = collect_sorted_rows(with_scores(df, forest))
    overrides = {
        "FEWEST_ROWS_AS_SETS": 1,
        "SCORED_PIECE_ROWS": 130,
        "SCORED_BLOCK_ROWS": 300,
    }
    for name, value in (overrides | {"MOST_SETS": most_sets}).items():
        monkeypatch.setattr(forest_plan, name, value)
    assert collect_sorted_rows(with_scores(df, forest)) == row_wise_scores


def test_out_of_bag_traverses_only_trees_not_trained_on_the_row(
    spark, matrix, monkeypatch
):
    settings = ForestSettings(trees=10, groves=10, max_depth=4)
    votes_df = forest_plan.with_votes(
        matrix, fit_forest(matrix, "id", settings, shared_draws=True)
    )
    counts_col = F.array(
        *(bootstrap_count("id", grove, settings.seed) for grove in range(10))
    )
    expected = []
    for row_id, votes, counts in votes_df.select("id", "votes", counts_col).collect():
        oob_votes = [vote for vote, count in zip(votes, counts) if not count]
        expected.append(
            (
                row_id,
                len(oob_votes),
                sum(oob_votes) / len(oob_votes) if oob_votes else None,
            )
        )

    traversal_count = spark.sparkContext.accumulator(0)
    grove_votes = forest_plan._grove_votes

    def spy_grove_votes(grove, values: np.ndarray) -> np.ndarray:
        traversal_count.add(len(values))
        return grove_votes(grove, values)

    monkeypatch.setattr(forest_plan, "_grove_votes", spy_grove_votes)
    assert_same_rows(out_of_bag(matrix, "id", settings)[0].drop("label"), expected)
    assert traversal_count.value == sum(num_trees for _, num_trees, _ in expected)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_batched_leaf_shapley_values_match_brute_force(width):
    rng = np.random.default_rng(width)
    leaf_values = rng.random(40)
    cover_fractions = rng.uniform(0.01, 1.3, (40, width)).clip(max=1)
    shapley_tables = forest_plan._iter_leaf_shapley_values(leaf_values, cover_fractions)
    for leaf_value, fractions, shapley_table in zip(
        leaf_values, cover_fractions, shapley_tables, strict=True
    ):
        unsatisfied_mask = rng.integers(2**width)
        satisfied, expected = 1 - (unsatisfied_mask >> np.arange(width) & 1), np.zeros(
            width
        )
        for feature in range(width):
            other_features = [other for other in range(width) if other != feature]
            for size in range(width):
                for coalition in combinations(other_features, size):
                    path_weight = math.prod(
                        satisfied[j] if j in coalition else fractions[j]
                        for j in other_features
                    )
                    marginal_contribution = (
                        leaf_value
                        * path_weight
                        * (satisfied[feature] - fractions[feature])
                    )
                    expected[feature] += (
                        marginal_contribution / width / math.comb(width - 1, size)
                    )
        assert shapley_table[unsatisfied_mask] == pytest.approx(expected, abs=1e-12)


def test_merged_subtree_contributions_match_per_leaf_contributions(
    matrix, forest, monkeypatch
):
    monkeypatch.setattr(forest_plan, "LOOKED_UP_ROWS", 250)
    by_subtrees = (
        explain(matrix, "id", forest).toPandas().sort_values(["id", "feature"])
    )
    monkeypatch.setattr(forest_plan, "MOST_MERGED_LINES", 0)
    by_leaves = explain(matrix, "id", forest).toPandas().sort_values(["id", "feature"])
    assert list(by_subtrees.contribution) == pytest.approx(
        list(by_leaves.contribution), abs=1e-13
    )


def test_fitted_forest_loads_in_one_stage_and_matches_node_table_scores(
    matrix, stages_of
):
    fitted = fit_forest(matrix, "id", SMALL_FOREST_SETTINGS)
    assert len(stages_of(lambda: fitted.groves)) == 1
    assert collect_sorted_rows(with_scores(matrix, fitted)) == collect_sorted_rows(
        with_scores(matrix, Forest(fitted.nodes))
    )


def test_grove_filter_scans_only_matching_rows(spark, matrix, stages_of, tmp_path):
    fitted = fit_forest(
        matrix, "id", replace(SMALL_FOREST_SETTINGS, trees=30, groves=3)
    )
    fitted.nodes.write.parquet(f"{tmp_path}/forest")
    grove_df = spark.read.parquet(f"{tmp_path}/forest").where("grove = 1")
    assert (
        sum(stage.inputRecords() for stage in stages_of(grove_df.collect))
        == grove_df.count()
    )


def test_evaluation_runs_all_seven_fits_concurrently(spark, tiny_dir, monkeypatch):
    start_barrier = Barrier(7, timeout=120)

    def fit_after_barrier(*args, **kwargs) -> Forest:
        start_barrier.wait()
        return fit_forest(*args, **kwargs)

    monkeypatch.setattr(forest_plan, "fit_forest", fit_after_barrier)
    assert (
        train_and_evaluate(spark, tiny_dir, settings=SMALL_FOREST_SETTINGS).count()
        == 38
    )


def test_fit_batches_shuffled_values_into_arrays(matrix, plots, stages_of):
    stages = stages_of(
        lambda: fit_forest(matrix.coalesce(2), "id", SMALL_FOREST_SETTINGS)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(plots)


def test_threshold_ranks_preserve_split_comparisons():
    features = np.array([0, 0, 0, 2, 2])
    thresholds = np.array([-1.0, 0.0, 2.5, -np.inf, 1.0])
    values = np.array([-np.inf, -1.0, -0.0, 0.5, 1.0, 2.5, 3.0, np.inf, np.nan])
    values = np.column_stack([values] * 3)
    ranks = forest_plan._threshold_ranks((features, thresholds, []), values)
    assert (
        (ranks[:, features] > np.arange(5)) == (values[:, features] > thresholds)
    ).all()
