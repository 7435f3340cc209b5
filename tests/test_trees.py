import numpy as np
import pytest

from scarpline.operators import trees
from scarpline.operators.trees import bin_edges, grow_tree


def test_bin_edges_handle_low_cardinality_and_skewed_values():
    assert bin_edges(np.array([3.0, 1.0, 1.0, 2.0]), 64).tolist() == [1.5, 2.5]
    assert bin_edges(np.ones(9), 64).tolist() == []
    skewed_values = np.append(np.zeros(9000), np.arange(1.0, 1001))
    assert 50 < len(bin_edges(skewed_values, 64)) < 64


@pytest.mark.parametrize("seed", range(5))
def test_node_weights_and_splits_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    bins = rng.integers(40, size=(900, 1), dtype=np.uint8)
    bootstrap_counts = rng.poisson(size=900)
    labels = (rng.random(900) < bins[:, 0] / 60).astype(np.uint8)
    label_weights = np.array([0.7, 1.9])
    edges = np.arange(40.0)[None] + 0.5
    tree = grow_tree(bins, edges, labels, bootstrap_counts, label_weights, 5, 30, rng)
    weights = np.eye(2)[labels] * label_weights * bootstrap_counts[:, None]

    def weighted_gini(rows: np.ndarray) -> float:
        return 2 * weights[rows].sum(axis=0).prod() / weights[rows].sum()

    queue = [(0, np.flatnonzero(bootstrap_counts))]
    for node, rows in queue:
        cover = weights[rows].sum()
        assert tree["cover"][node] == pytest.approx(cover)
        assert tree["share"][node] == pytest.approx(weights[rows, 1].sum() / cover)
        node_bins = bins[rows, 0]
        splits = {
            edge: (rows[node_bins <= edge], rows[node_bins > edge]) for edge in edges[0]
        }
        gains = {
            edge: (weighted_gini(rows) - sum(map(weighted_gini, children))) / cover
            for edge, children in splits.items()
            if min(map(len, children)) >= 5
        }
        assert tree["gain"][node] == pytest.approx(
            max(gains.values(), default=0.0), abs=1e-9
        )
        if tree["left"][node] != node:
            assert gains[tree["threshold"][node]] == pytest.approx(tree["gain"][node])
            queue += zip(
                (tree["left"][node], tree["right"][node]),
                splits[tree["threshold"][node]],
            )
    assert len(queue) == len(tree["node"]) > 20


def test_split_search_skips_empty_bins(monkeypatch):
    input_sizes = []
    original_impurity = trees._impurity

    def impurity_spy(
        negative_weights: np.ndarray, positive_weights: np.ndarray
    ) -> np.ndarray:
        input_sizes.append(negative_weights.size)
        return original_impurity(negative_weights, positive_weights)

    monkeypatch.setattr(trees, "_impurity", impurity_spy)
    rng = np.random.default_rng(0)
    bins = rng.integers(64, size=(4000, 9), dtype=np.uint8)
    labels = rng.integers(2, size=4000)
    edges = np.tile(np.arange(64.0), (9, 1))
    tree = grow_tree(bins, edges, labels, np.ones(4000, int), np.ones(2), 5, 30, rng)
    exhaustive_evaluations = 2 * 3 * 64 * np.count_nonzero(tree["gain"])
    assert sum(input_sizes) < 0.6 * exhaustive_evaluations


def test_retaining_rows_that_reached_a_leaf_does_not_change_tree(monkeypatch):
    def build_tree(max_idle_fraction: float) -> dict[str, list]:
        monkeypatch.setattr(trees, "MOST_IDLE_SHARE", max_idle_fraction)
        rng = np.random.default_rng(0)
        bins = rng.integers(64, size=(3000, 9))
        bootstrap_counts = rng.poisson(size=3000)
        labels = rng.random(3000) < bins[:, 0] / 90
        edges = np.tile(np.arange(64.0), (9, 1))
        tree = grow_tree(
            bins, edges, labels, bootstrap_counts, np.array([0.7, 1.9]), 5, 30, rng
        )
        return {name: values.tolist() for name, values in tree.items()}

    assert build_tree(0.0) == build_tree(0.2) == build_tree(1.0)
