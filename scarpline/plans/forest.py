"""Stage three, first half: fitting, validating and explaining the class-weighted random forest.

The rows are binned once, and the trees are distributed across tasks that each grow a few. A fitted
forest is stored as a node table, from which scores, importances and explanations are computed. As
flat arrays, the trees take a fraction of the memory of a Spark ML model and are broadcast once.

Each query here retrains on the field plots. To train once and score repeatedly, run
``train_and_evaluate`` and load its ``forest`` table into a ``Forest``.
"""

import logging
import math
import statistics
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scarpline import study
from scarpline.operators.trees import bin_edges, grow_tree
from scarpline.plans.evaluation import (
    confusion_rows,
    outcome_counts,
    report_rows,
    roc_auc,
)
from scarpline.plans.features import POINT_COLUMNS, is_complete, point_features
from scarpline.plans.training_data import (
    ensure_row_key,
    build_model_input,
    read_feature_csv,
    sample_rows_to_explain,
    training_matrix,
    with_folds,
)
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    list_committed_folders,
    next_version_folder,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# A ``grove`` is a sub-forest: a group of trees that are broadcast and explained together. Nodes are
# numbered from 0 at the root. A row goes ``left`` if its ``feature`` is at most the ``threshold``;
# a leaf points to itself. ``cover`` is the training weight in a node, ``share`` the fraction of it
# with label 1, and ``gain`` the decrease in Gini impurity from its split.
NODE_SCHEMA = """
    grove int, tree int, node int, feature smallint, threshold double, left int, right int,
    cover double, share double, gain double"""

Tree = dict[str, np.ndarray]
TREE_FIELDS = ("feature", "threshold", "left", "right", "cover", "share")

# The features and thresholds of a grove's distinct split conditions, followed by its trees. Each
# node stores the index of its condition in ``question`` instead of a feature and threshold.
SubForest = tuple[np.ndarray, np.ndarray, list[Tree]]

# Partial Shapley values are rounded to multiples of this step, so their sums are exact in any order.
CONTRIBUTION_STEP = 2.0**-48

# Each task gets a copy of the binned rows (one byte per value), so it grows several trees on them.
TREES_PER_TASK = 10

# A task sorts a block of rows and scores it in chunks of similar rows. A chunk's bitmasks take one
# bit per row and split condition of a grove.
SCORED_BLOCK_ROWS = 500_000
SCORED_PIECE_ROWS = 32_768
MAX_MASK_BITS = 2**28

# Bitset traversal is used for large chunks, and only while a tree level has few active nodes.
FEWEST_ROWS_AS_SETS = 16_384
MOST_SETS = 128

# Number of tree levels to traverse before filtering out the rows that have reached a leaf.
LEVEL_BATCH_SIZE = 4

# Maximum number of nodes to collect and broadcast, at about 26 bytes each.
MOST_NODES = 10_000_000

# Groves are collected to the driver one at a time, or in batches of up to about this many nodes.
COLLECTED_NODES = 500_000

# With ten shared samples, one row in a hundred is in every sample and gets no out-of-bag score.
OUT_OF_BAG_SAMPLES = 10

# Rows are explained in blocks large enough to amortize building every leaf's lookup table, and are
# looked up in small batches to stay in cache. A leaf's table has one entry per feature subset. The
# tables of a small subtree are merged if there are several rows per entry of the merged table.
EXPLAINED_BLOCK_ROWS = 65_536
LOOKED_UP_ROWS = 2048
MOST_MERGED_LINES = 16_384
ROWS_PER_MERGED_LINE = 2
MAX_EXPLAINED_FEATURES = 16
LEAF_BATCH_SIZE = 16


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Model size grows with the training set, so ``max_fitted_rows`` bounds it: a larger input is
    reduced to a seeded, stratified sample before fitting. Scores and explanations always cover
    every row.
    """

    trees: int = 300
    min_leaf_rows: int = 5
    max_depth: int = 30
    max_bins: int = 64
    max_fitted_rows: int = 200_000
    groves: int = 8
    seed: int = study.SEED


def _to_subforest(rows: pa.Table) -> SubForest:
    """Build a ``SubForest`` from a table with one row per node or one row of arrays per tree."""
    if "node" in rows.column_names:
        rows = rows.sort_by([("tree", "ascending"), ("node", "ascending")])
        fields = {name: rows[name].to_numpy() for name in TREE_FIELDS}
        root_offsets = np.flatnonzero(rows["node"].to_numpy() == 0)[1:]
    else:
        rows = rows.sort_by("tree")
        fields = {name: pc.list_flatten(rows[name]).to_numpy() for name in TREE_FIELDS}
        root_offsets = pc.list_value_length(rows["share"]).to_numpy().cumsum()[:-1]
    thresholds, threshold_ids = np.unique(fields.pop("threshold"), return_inverse=True)
    codes = fields.pop("feature").astype(np.intp) * len(thresholds) + threshold_ids
    conditions, condition_ids = np.unique(codes, return_inverse=True)
    fields["question"] = condition_ids.astype(np.min_scalar_type(len(conditions)))
    trees = zip(*(np.split(values, root_offsets) for values in fields.values()))
    features, threshold_ids = np.divmod(conditions, len(thresholds))
    return (
        features,
        thresholds[threshold_ids],
        [dict(zip(fields, tree)) for tree in trees],
    )


class Forest:
    """A forest backed by a ``nodes`` table, whose ``feature`` metadata lists the features in order.

    A newly fitted forest also has ``trees``: the same nodes as one row of arrays per tree, which
    loads much faster.
    """

    def __init__(self, nodes: DataFrame, trees: DataFrame | None = None):
        self.nodes, self.trees = nodes, trees
        self.features: list[str] = nodes.schema["feature"].metadata["names"]

    @cached_property
    def groves(self) -> dict[int, Broadcast]:
        """One broadcast variable per grove, so that a task fetches only the trees it needs."""
        is_packed = self.trees is not None
        node_count = (
            sum(root.nodes for root in self._roots) if is_packed else self.nodes.count()
        )
        if node_count > MOST_NODES:
            raise ValueError(
                f"A forest of {node_count} nodes is too large to broadcast."
            )
        grove_ids, groves = list(self.root_shares), {}
        batch_size = max(1, len(grove_ids) * COLLECTED_NODES // max(node_count, 1))
        for start in range(0, len(grove_ids), batch_size):
            groves |= self._broadcast(grove_ids[start : start + batch_size])
            pa.default_memory_pool().release_unused()
        return groves

    def _broadcast(self, grove_ids: list[int]) -> dict[int, Broadcast]:
        df, sort_cols = (
            (self.nodes, ["node"]) if self.trees is None else (self.trees, [])
        )
        df = df.where(F.col("grove").isin(grove_ids))
        table = df.select("grove", "tree", *sort_cols, *TREE_FIELDS).toArrow()
        sc = self.nodes.sparkSession.sparkContext
        return {
            grove: sc.broadcast(
                _to_subforest(table.filter(pc.equal(table["grove"], grove)))
            )
            for grove in grove_ids
        }

    @cached_property
    def _roots(self) -> list[Row]:
        """The root ``share`` of each tree, sorted by ``grove`` and ``tree``."""
        if self.trees is None:
            roots = self.nodes.where(F.col("node") == 0).select(
                "grove", "tree", "share"
            )
        else:
            share = F.col("share")[0].alias("share")
            size = F.size("share").alias("nodes")
            roots = self.trees.select("grove", "tree", share, size, "depth")
        return sorted(roots.collect())

    @cached_property
    def root_shares(self) -> dict[int, list[float]]:
        """The root ``share`` of each tree, grouped by grove."""
        shares: dict[int, list[float]] = {}
        for root in self._roots:
            shares.setdefault(root.grove, []).append(root.share)
        return shares

    @property
    def size(self) -> int:
        """The number of trees."""
        return sum(map(len, self.root_shares.values()))


# Fitting


def _bootstrap_draw(key: str, grove: int, seed: int) -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:grove {grove}"), key), 11)
        / 2.0**53
    )


def bootstrap_count(key: str, grove: int, seed: int) -> Column:
    """Return a row's count in a grove's shared bootstrap sample; 0 for about 37% of rows."""
    # Sample from Poisson(1) by applying the inverse CDF to a uniform draw.
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(13))
    draw = _bootstrap_draw(key, grove, seed)
    return F.size(F.filter(F.lit(list(cdf)), lambda cum_prob: cum_prob <= draw))


def _sample_training_rows(
    matrix: DataFrame, key: str, settings: ForestSettings
) -> tuple[DataFrame, dict[int, int]]:
    """Return a stratified sample of at most ``max_fitted_rows`` rows and its count per label."""
    total, key_count, positives = matrix.agg(
        F.count("*"), F.count_distinct(key), F.count_if(F.col("label") == 1)
    ).first()
    if key_count < total:
        raise ValueError(f"The training rows must each have their own {key}.")
    class_sizes = {
        label: size for label, size in enumerate([total - positives, positives]) if size
    }
    if total <= settings.max_fitted_rows:
        return matrix, class_sizes

    log.warning(
        "Fitting a sample of %d of the %d labelled rows.",
        settings.max_fitted_rows,
        total,
    )
    remaining = settings.max_fitted_rows - len(class_sizes)
    quotas = {
        label: 1 + size * remaining // total for label, size in class_sizes.items()
    }
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{settings.seed}:fitted"), key), 11)
        / 2.0**53
    )
    # Pre-filter to slightly more rows than the quota, so that only those need sorting.
    samples = [
        matrix.where(
            (F.col("label") == label)
            & (draw < (1.2 * quota + 200) / class_sizes[label])
        )
        .orderBy(draw, key)
        .limit(quota)
        for label, quota in quotas.items()
    ]
    return reduce(DataFrame.unionByName, samples), quotas


def fit_forest(
    matrix: DataFrame,
    key: str,
    settings: ForestSettings = ForestSettings(),
    shared_draws: bool = False,
) -> Forest:
    """Fit a forest that predicts ``label`` from every other column except the unique ``key``.

    Class weights are balanced, and each split considers the square root of the number of features.
    Every tree draws its own bootstrap sample, unless ``shared_draws`` is set, in which case each
    grove shares the sample defined by ``bootstrap_count``. Every leaf holds at least
    ``min_leaf_rows`` distinct rows. The result is independent of row order and partitioning. Empty
    input produces a forest with no trees.

    Each task grows whole trees on the training rows, which are capped by the settings. A fit thus
    takes two shuffles regardless of tree depth, and collects neither rows nor nodes to the driver.
    """
    spark = matrix.sparkSession
    ensure_checkpoint_dir(spark)
    features = [name for name in matrix.columns if name not in (key, "label")]
    matrix, class_sizes = _sample_training_rows(matrix, key, settings)
    if not class_sizes:
        log.warning("There are no rows to train on; the forest will score nothing.")
    n_features = len(features)
    row_count = sum(class_sizes.values())
    class_weights = np.zeros(2)
    for label, size in class_sizes.items():
        class_weights[label] = row_count / len(class_sizes) / size

    shared_groves = range(settings.groves if shared_draws else 0)
    bootstrap_cols = [
        bootstrap_count(key, grove, settings.seed) for grove in shared_groves
    ]
    binned_df = _bin_columns(matrix, key, features, bootstrap_cols, settings.max_bins)
    n_tasks = math.ceil(settings.trees / TREES_PER_TASK)
    # Cluster each task's trees by grove, so that loading a stored grove can skip most files.
    ids_by_grove = sorted(
        range(settings.trees), key=lambda tree_id: tree_id % settings.groves
    )
    task_tree_ids = [ids.tolist() for ids in np.array_split(ids_by_grove, n_tasks)]
    # One row of arrays per tree is far cheaper to store and read than one row per node.
    _, _, *fields = StructType.fromDDL(NODE_SCHEMA)
    array_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    )
    schema = StructType.fromDDL(f"grove int, tree int, depth int, {array_ddl}")
    arrow_schema = to_arrow_schema(schema)
    code_type = np.min_scalar_type(settings.max_bins - 1)

    def grow_trees(group: pa.Table) -> pa.Table:
        group = group.sort_by("column")
        codes = [
            np.frombuffer(buffer, code_type) for buffer in group["codes"].to_pylist()
        ]
        bins, (labels, *shared_counts) = (
            np.column_stack(codes[:n_features]),
            codes[n_features:],
        )
        edges = np.zeros((n_features, settings.max_bins))
        for padded_edges, feature_edges in zip(edges, group["edges"].to_pylist()):
            padded_edges[: len(feature_edges)] = feature_edges
        trees = [arrow_schema.empty_table()]
        for tree_id in task_tree_ids[group["task"][0].as_py()]:
            tree, grove = divmod(tree_id, settings.groves)
            rng = np.random.default_rng([settings.seed % 2**64, tree_id])
            sample_counts = (
                shared_counts[grove] if shared_draws else rng.poisson(size=len(labels))
            )
            # With very few rows, a tree's bootstrap sample may be empty; skip such trees.
            if sample_counts.any():
                limits = settings.min_leaf_rows, settings.max_depth
                fitted = grow_tree(
                    bins, edges, labels, sample_counts, class_weights, *limits, rng
                )
                row = {
                    "grove": [grove],
                    "tree": [tree],
                    "depth": [fitted["depth"].max()],
                }
                for name, values in fitted.items():
                    row.setdefault(
                        name, pa.ListArray.from_arrays([0, len(values)], values)
                    )
                trees.append(
                    pa.table(row).select(arrow_schema.names).cast(arrow_schema)
                )
        return pa.concat_tables(trees)

    # Tasks are few and expensive, so partition by ID rather than by hash to avoid skew.
    trees_df = (
        binned_df.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(grow_trees, schema)
        .checkpoint()
    )
    nodes_df = trees_df.select(
        "grove", "tree", F.inline(F.arrays_zip(*(f.name for f in fields)))
    )
    forest = Forest(nodes_df.withMetadata("feature", {"names": features}), trees_df)
    if any(root.depth == settings.max_depth for root in forest._roots):
        log.warning("Some trees stopped growing at depth %d.", settings.max_depth)
    return forest


@contextmanager
def meanwhile(spark: SparkSession, work: Callable, *arguments) -> Iterator[Future]:
    """Run ``work`` in a background thread during the ``with`` block, to make use of idle cores."""
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(work), *arguments)


def _bin_columns(
    matrix: DataFrame,
    key: str,
    features: list[str],
    bootstrap_cols: list[Column],
    max_bins: int,
) -> DataFrame:
    """Pack the features, label and ``bootstrap_cols`` into one row of ``codes`` per ``column``.

    A feature's codes are its bin indices, and ``edges`` holds the bins' upper bounds. Codes are
    sorted by key, so that bootstrap sampling is reproducible.
    """
    n_features = len(features)
    code_type = np.min_scalar_type(max_bins - 1)

    def transpose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *columns = (
                pa.ListArray.from_arrays([0, len(col)], col) for col in batch.columns
            )
            for column, values in enumerate(columns):
                column_id = pa.array([column], pa.int32())
                yield pa.record_batch(
                    {"column": column_id, "keys": keys, "values": values}
                )

    def encode_column(group: pa.Table) -> pa.Table:
        column = group["column"][0].as_py()
        order = pc.sort_indices(pc.list_flatten(group["keys"]))
        values = pc.list_flatten(group["values"]).take(order).to_numpy()
        if np.isnan(values).any() or (
            column == n_features and not np.isin(values, (0, 1)).all()
        ):
            raise ValueError(
                "Every training row needs all features and a label of 0 or 1."
            )
        edges = bin_edges(values, max_bins) if column < n_features else np.zeros(0)
        codes = (
            np.searchsorted(edges, values) if column < n_features else values
        ).astype(code_type)
        packed = {"edges": [edges], "codes": [codes.tobytes()]}
        return pa.table({"column": group["column"][:1], **packed})

    # Shuffle one array per batch and column rather than individual values.
    input_cols = [*map(F.col, [*features, "label"]), *bootstrap_cols]
    double_cols = [
        col.cast("double").alias(f"column_{i}") for i, col in enumerate(input_cols)
    ]
    key_type = matrix.schema[key].dataType.simpleString()
    return (
        matrix.select(F.col(key).alias("key"), *double_cols)
        .mapInArrow(
            transpose_batches,
            f"column int, keys array<{key_type}>, values array<double>",
        )
        .groupBy("column")
        .applyInArrow(encode_column, "column int, edges array<double>, codes binary")
    )


def extract_tree_nodes(
    spark: SparkSession, model: RandomForestClassificationModel, grove: int
) -> DataFrame:
    """Convert a Spark ML random forest to a node table for use in a ``Forest``."""
    path = new_scratch_path(spark, "grove")
    model.save(path)
    negative_weight = F.col("impurityStats")[0]
    positive_weight = F.col("impurityStats")[1]
    is_leaf = F.col("leftChild") < 0
    # With very few rows, a tree's bootstrap sample may be empty; filter out such trees.
    return (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .where(negative_weight + positive_weight > 0)
        .select(
            F.lit(grove).alias("grove"),
            F.col("treeID").alias("tree"),
            F.col("id").alias("node"),
            F.greatest("split.featureIndex", F.lit(0))
            .cast("smallint")
            .alias("feature"),
            F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
                "threshold"
            ),
            F.when(is_leaf, F.col("id")).otherwise(F.col("leftChild")).alias("left"),
            F.when(is_leaf, F.col("id")).otherwise(F.col("rightChild")).alias("right"),
            (negative_weight + positive_weight).alias("cover"),
            (positive_weight / (negative_weight + positive_weight)).alias("share"),
            F.greatest("gain", F.lit(0.0)).alias("gain"),
        )
    )


# Scoring


def _traverse_with_bitsets(
    tree: Tree, split_masks: np.ndarray, count: int
) -> np.ndarray:
    """Return each row's leaf, or its current node once a level needs too many bitsets.

    The rows in a node are stored as a bitset, and ``split_masks`` holds the bitset of rows that go
    right for each split condition. One operation thus routes 64 rows, and branches that no row
    takes are skipped.
    """
    left = tree["left"]
    right = tree["right"]
    n_words = split_masks.shape[1]
    nodes = np.zeros(1, np.intp)
    bitsets = np.full((1, n_words), ~np.uint64(0))
    final_nodes, final_bitsets = [], []
    while len(nodes):
        is_reached = bitsets.max(axis=1) > 0
        is_active = is_reached & (left.take(nodes) != nodes)
        is_active &= np.count_nonzero(is_active) <= MOST_SETS
        final_nodes.append(nodes[is_reached ^ is_active])
        final_bitsets.append(bitsets[is_reached ^ is_active])
        nodes = nodes[is_active]
        parent_bitsets = bitsets[is_active]
        bitsets = np.empty((2 * len(nodes), n_words), np.uint64)
        left_bitsets = bitsets[: len(nodes)]
        right_bitsets = bitsets[len(nodes) :]
        np.bitwise_and(
            parent_bitsets, split_masks[tree["question"].take(nodes)], out=right_bitsets
        )
        np.bitwise_xor(parent_bitsets, right_bitsets, out=left_bitsets)
        nodes = np.concatenate([left.take(nodes), right.take(nodes)])

    # Each row is in exactly one bitset. Recover that bitset's index one bit at a time, by ORing the
    # upper half of the list into the lower half.
    bitsets = np.concatenate(final_bitsets)
    indices = np.zeros(count, np.min_scalar_type(len(bitsets)))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper = bitsets[: 1 << bit], bitsets[1 << bit :]
        bitsets[: len(upper)] |= upper
        indices += indices
        indices += np.unpackbits(
            np.bitwise_or.reduce(upper).view(np.uint8), count=count
        )
    return np.concatenate(final_nodes).take(indices)


def _threshold_ranks(grove: SubForest, values: np.ndarray) -> np.ndarray:
    """Encode each value as the index of the first condition on its feature that sends it left.

    Conditions are sorted by feature and threshold, so a row goes right at those with a lower index.
    The indices fit a small integer type, which keeps a chunk of rows in cache.
    """
    features, thresholds, _ = grove
    ranks = np.empty(values.shape, np.min_scalar_type(len(features)))
    bounds = np.searchsorted(features, np.arange(values.shape[1] + 1))
    for feature, (start, end) in enumerate(pairwise(bounds)):
        feature_values = np.fmax(values[:, feature], -np.inf)
        ranks[:, feature] = start + np.searchsorted(
            thresholds[start:end], feature_values
        )
    return ranks


def _traverse_to_leaves(
    grove: SubForest, tree: Tree, ranks: np.ndarray, start_nodes: np.ndarray
) -> np.ndarray:
    """Return each row's leaf, traversing all rows level by level from ``start_nodes``."""
    is_split = tree["left"] != tree["right"]
    rows = np.flatnonzero(is_split.take(start_nodes))
    if not len(rows):
        return start_nodes
    # Node IDs are doubled, so that adding the split result (0 or 1) gives the child's position.
    children = 2 * np.column_stack([tree["left"], tree["right"]]).ravel().astype(
        np.intp
    )
    condition = tree["question"].repeat(2)
    is_split = is_split.repeat(2)
    feature = grove[0].take(condition)
    flat_ranks = ranks.ravel()
    leaves = 2 * start_nodes
    nodes = 2 * start_nodes.take(rows)
    while len(rows):
        row_offsets = rows * ranks.shape[1]
        for _ in range(LEVEL_BATCH_SIZE):
            offsets = feature.take(nodes, mode="wrap")
            offsets += row_offsets
            nodes += flat_ranks.take(offsets, mode="wrap") > condition.take(
                nodes, mode="wrap"
            )
            nodes = children.take(nodes, mode="wrap")
        leaves[rows] = nodes
        active = np.flatnonzero(is_split.take(nodes, mode="wrap"))
        rows = rows.take(active, mode="wrap")
        nodes = nodes.take(active, mode="wrap")
    return leaves >> 1


def _grove_votes(grove: SubForest, values: np.ndarray) -> np.ndarray:
    """Sum the leaf probabilities of the grove's trees for each row of ``values``."""
    (features, thresholds, trees), count = grove, len(values)
    if use_bitsets := count >= FEWEST_ROWS_AS_SETS:
        split_masks = np.zeros((len(features), math.ceil(count / 64)), np.uint64)
        columns = values.T.copy()
        for mask, feature, threshold in zip(
            split_masks.view(np.uint8), features, thresholds
        ):
            mask[: math.ceil(count / 8)] = np.packbits(columns[feature] > threshold)
    votes = np.zeros(count)
    roots = np.zeros(count, np.intp)
    ranks = _threshold_ranks(grove, values)
    for tree in trees:
        start_nodes = (
            _traverse_with_bitsets(tree, split_masks, count) if use_bitsets else roots
        )
        votes += tree["share"].take(
            _traverse_to_leaves(grove, tree, ranks, start_nodes)
        )
    return votes


def _iter_matrix_blocks(
    batches: Iterator[pa.Array], n_columns: int
) -> Iterator[np.ndarray]:
    """Concatenate batches of vectors into matrices of about ``SCORED_BLOCK_ROWS`` rows."""
    buffer = []
    for vectors in batches:
        buffer.append(
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_columns)
        )
        if sum(map(len, buffer)) >= SCORED_BLOCK_ROWS:
            block, buffer = np.concatenate(buffer), []
            yield block
    if buffer:
        yield np.concatenate(buffer)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition the rows round-robin into ``spark.sql.shuffle.partitions`` partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def with_votes(
    rows: DataFrame,
    forest: Forest,
    is_spread: bool = False,
    is_asked: Sequence[Column] = (),
) -> DataFrame:
    """Add ``votes``: for each grove, the sum of its trees' probabilities of label 1.

    Features are matched by name, and a row with a missing feature gets null. Traversing hundreds of
    trees costs far more than shuffling a row, so the rows are first repartitioned evenly. Set
    ``is_spread`` to skip this if they already are.

    ``is_asked`` may hold a condition per grove. Where it is false, that grove's vote is left at 0.
    """
    broadcasts = list(forest.groves.values())
    n_features = len(forest.features)
    input_cols = [
        *forest.features,
        *(condition.cast("double") for condition in is_asked),
    ]
    input_count = len(input_cols)

    @F.arrow_udf("array<double>")
    def count_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_matrix_blocks(batches, input_count):
            values = block[:, :n_features]
            grove_mask = block[:, n_features:]
            # Sort by the leading features: similar rows (e.g. from one storm) visit few nodes.
            order = np.lexsort(values.T[1::-1])
            sums = np.zeros((len(values), len(broadcasts)))
            for index, grove in enumerate(broadcast.value for broadcast in broadcasts):
                row_ids = (
                    order[grove_mask[order, index] > 0] if grove_mask.size else order
                )
                chunk_size = min(SCORED_PIECE_ROWS, MAX_MASK_BITS // len(grove[0]))
                for chunk in np.array_split(
                    row_ids, max(1, math.ceil(len(row_ids) / chunk_size))
                ):
                    sums[chunk, index] = _grove_votes(grove, values[chunk])
            yield pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * len(broadcasts), sums.ravel()
            )

    votes = count_votes(F.array(*input_cols).cast("array<double>"))
    partitioned_df = rows if is_spread else repartition_evenly(rows)
    return partitioned_df.withColumn(
        "votes", F.when(is_complete(forest.features), votes)
    )


def _sum_votes() -> Column:
    return F.aggregate("votes", F.lit(0.0), lambda acc, vote: acc + vote)


def with_scores(rows: DataFrame, forest: Forest, is_spread: bool = False) -> DataFrame:
    """Add the landslide ``probability``, averaged over all trees, and the ``prediction``."""
    return (
        with_votes(rows, forest, is_spread)
        .withColumn("probability", F.try_divide(_sum_votes(), F.lit(forest.size)))
        .withColumn(
            "prediction", (F.col("probability") > study.DECISION_THRESHOLD).cast("int")
        )
        .drop("votes")
    )


def forest_fit_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the forest on the field plots, store it as ``forest``, and score its training rows."""
    matrix = training_matrix(spark, data_dir)
    folder = next_version_folder(spark, f"{out_dir or new_scratch_path(spark)}/forest")
    fit_forest(matrix, "plot_id", settings).nodes.write.parquet(folder)
    forest = Forest(spark.read.parquet(folder))
    return with_scores(matrix, forest).select(
        "plot_id", "label", "probability", "prediction"
    )


def score_survey_points(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score the inspected points, a test set of locations not seen during training."""
    matrix = training_matrix(spark, data_dir)
    with meanwhile(spark, fit_forest, matrix, "plot_id", settings) as forest_future:
        points_df = build_model_input(point_features(spark, data_dir), "point_id")
    scored_df = (
        with_scores(points_df, forest_future.result())
        .select("point_id", "label", "rain_slope_danger", "probability", "prediction")
        .checkpoint()
    )
    log.info(
        "On the inspected points: area under the ROC curve %s, outcomes %s.",
        roc_auc(scored_df, "probability").first().auc,
        outcome_counts(scored_df, "probability").first().asDict(),
    )
    return scored_df


# Cross-validation and out-of-bag evaluation


def cross_validate(
    matrix: DataFrame, key: str, settings: ForestSettings
) -> tuple[DataFrame, dict[tuple[str, str], float | None]]:
    """Score each stratified fold with a forest fitted, and weighted, on the other folds only.

    Returns a DataFrame of ``key``, ``label``, ``fold``, ``probability`` and ``fold_auc``, and a
    dict of the per-fold AUCs with their mean and standard deviation, keyed by (metric, subject).
    A fold that lacks either class has no AUC.
    """
    folds_df = with_folds(matrix, key, settings.seed)
    folds = range(1, study.NUM_FOLDS + 1)

    def fit_excluding_fold(fold: int) -> Forest:
        return fit_forest(
            folds_df.where(F.col("fold") != fold).drop("fold"), key, settings
        )

    # The fits run concurrently, but their forests are collected and broadcast one at a time.
    with ThreadPoolExecutor(study.NUM_FOLDS) as pool:
        with_session = inheritable_thread_target(matrix.sparkSession)
        futures = {
            fold: pool.submit(with_session(fit_excluding_fold), fold) for fold in folds
        }
        scored_dfs = [
            with_scores(folds_df.where(F.col("fold") == fold), future.result())
            for fold, future in futures.items()
        ]
    scores_df = reduce(DataFrame.unionByName, scored_dfs).select(
        key, "label", "fold", "probability"
    )
    scores_df = scores_df.checkpoint()
    for future in futures.values():
        for broadcast in future.result().groves.values():
            broadcast.destroy()

    auc_by_fold = dict(
        roc_auc(scores_df, "probability", ["fold"]).select("fold", "auc").collect()
    )
    aucs = [auc_by_fold.get(fold) for fold in folds]
    valid = [auc for auc in aucs if auc is not None]
    mean, std = (
        (statistics.fmean(valid), statistics.pstdev(valid)) if valid else (None, None)
    )
    log.info("Area under the ROC curve: mean %s, deviation %s.", mean, std)

    metrics = {("fold_auc", str(fold)): auc for fold, auc in zip(folds, aucs)}
    metrics |= {("auc_mean", "all"): mean, ("auc_std", "all"): std}
    fold_auc = F.element_at(F.lit(aucs).cast("array<double>"), F.col("fold"))
    return scores_df.withColumn("fold_auc", fold_auc), metrics


def forest_cross_validation(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each plot's out-of-fold probability and the AUC of its fold."""
    scores_df, _ = cross_validate(training_matrix(spark, data_dir), "plot_id", settings)
    return scores_df


def out_of_bag(
    matrix: DataFrame, key: str, settings: ForestSettings
) -> tuple[DataFrame, float | None]:
    """Score each row with the trees whose bootstrap sample left it out.

    The trees share a few samples derived from the row keys, so sample membership can be recomputed
    from the key alone. Returns a DataFrame of ``key``, ``label``, ``oob_trees`` and
    ``oob_probability``, and the out-of-bag accuracy over the scored rows.
    """
    settings = replace(settings, groves=OUT_OF_BAG_SAMPLES)
    forest = fit_forest(matrix, key, settings, shared_draws=True)
    # A draw below the first CDF value in ``bootstrap_count`` gives a count of 0.
    oob_flags = [
        _bootstrap_draw(key, grove, settings.seed) < math.exp(-1)
        for grove in forest.groves
    ]
    oob_trees = F.lit(0)
    for is_oob, roots in zip(oob_flags, forest.root_shares.values()):
        oob_trees += F.when(is_oob, len(roots)).otherwise(0)
    probability = F.try_divide(_sum_votes(), oob_trees)
    scores_df = (
        with_votes(matrix, forest, is_asked=oob_flags)
        .select(
            key,
            "label",
            oob_trees.alias("oob_trees"),
            probability.alias("oob_probability"),
        )
        .checkpoint()
    )
    for broadcast in forest.groves.values():
        broadcast.destroy()

    prediction = (F.col("oob_probability") > study.DECISION_THRESHOLD).cast("int")
    accuracy = scores_df.agg(F.avg((prediction == F.col("label")).cast("int"))).first()[
        0
    ]
    log.info("Out-of-bag accuracy: %s.", accuracy)
    return scores_df, accuracy


def forest_out_of_bag(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each plot's out-of-bag probability and the overall out-of-bag accuracy."""
    scores_df, accuracy = out_of_bag(
        training_matrix(spark, data_dir), "plot_id", settings
    )
    return scores_df.withColumn("oob_accuracy", F.lit(accuracy).cast("double"))


# Feature importance and SHAP values


def rank_importances(forest: Forest) -> DataFrame:
    """Rank features by decrease in impurity, normalized per tree and averaged over the trees.

    Returns ``feature``, ``importance``, ``position`` and ``top_three``, in descending order of
    importance. The importances sum to 1, or are all 0 if no tree splits.
    """
    normalized_gain = F.col("gain") / F.sum("gain").over(
        Window.partitionBy("grove", "tree")
    )
    gains = dict(
        forest.nodes.where(F.col("gain") > 0)
        .groupBy("grove", "tree", "feature")
        .agg(F.sum(F.col("gain") * F.col("cover")).alias("gain"))
        .select("feature", normalized_gain.alias("share"))
        .groupBy("feature")
        .agg(F.round(F.sum("share"), 10))
        .collect()
    )
    total = math.fsum(gains.values()) or 1.0
    importances = {
        name: gains.get(i, 0.0) / total for i, name in enumerate(forest.features)
    }
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    return forest.nodes.sparkSession.createDataFrame(
        [
            (name, importances[name], rank, rank <= 3)
            for rank, name in enumerate(ranked, start=1)
        ],
        "feature string, importance double, position int, top_three boolean",
    )


def forest_importances(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit the forest on the field plots and rank the features by Gini importance."""
    return rank_importances(
        fit_forest(training_matrix(spark, data_dir), "plot_id", settings)
    )


def _iter_leaf_shapley_values(
    leaf_probs: np.ndarray, cover_fractions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a lookup table of Shapley values per leaf, indexed by a row's unmet features.

    The value of a coalition of known features is the forest's expected output when splits on the
    other features are followed both ways, in proportion to the training weight on each side
    (Lundberg et al. 2020). That value is a sum over leaves, and each leaf's term is a product over
    features:

        leaf probability * product of (met[j] if j is known else cover_fractions[j])

    where met[j] is 1 if the row meets all conditions on feature j along the path to the leaf, and
    cover_fractions[j] is the fraction of the training weight that does. The Shapley value of
    feature i in such a product is

        (met[i] - cover_fractions[i]) * integral over t in [0, 1] of
            product over j != i of ((1 - t) * cover_fractions[j] + t * met[j])

    The integrand is a polynomial, so Gauss-Legendre quadrature is exact. The result depends on the
    row only through the bitmask of its unmet features. The products are computed separately for
    each half of the features, and two matrix multiplications integrate all their combinations.
    """
    n_features = cover_fractions.shape[1]
    points, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
    t = (points + 1) / 2
    weights = weights / 2
    half = n_features // 2

    def compute_products(fractions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the full product and each feature's integrand, by leaf, feature, t and mask."""
        count = fractions.shape[1]
        met = np.array([1.0, 0.0])
        cover = fractions[:, :, None, None]
        is_unmet = np.arange(2**count) >> np.arange(count)[:, None, None] & 1 > 0
        factors = (1 - t)[:, None] * cover + t[:, None] * met
        factors, ratios = (
            np.where(is_unmet, cases[..., 1:], cases[..., :1])
            for cases in (factors, (met - cover) / factors)
        )
        product = factors.prod(axis=1, keepdims=True)
        return product, product * ratios

    for start in range(0, len(leaf_probs), LEAF_BATCH_SIZE):
        leaves = slice(start, start + LEAF_BATCH_SIZE)
        scale = leaf_probs[leaves, None, None, None] * weights[:, None]
        low, low_terms = compute_products(cover_fractions[leaves, :half])
        high, high_terms = (
            (scale * x).swapaxes(2, 3)
            for x in compute_products(cover_fractions[leaves, half:])
        )
        tables = np.empty((len(scale), n_features, high.shape[2], low.shape[3]))
        np.matmul(high, low_terms, out=tables[:, :half])
        np.matmul(high_terms, low, out=tables[:, half:])
        yield from tables.reshape(len(scale), n_features, -1).swapaxes(1, 2).copy()


def _collect_nonzero_leaves(
    tree: Tree, feature: list[int], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero leaves' probabilities and per-feature cover fractions, left to right."""
    left, right, cover, share = (
        tree[name].tolist() for name in ("left", "right", "cover", "share")
    )
    stack, leaves = [(0, [1.0] * n_features)], []
    while stack:
        node, cover_fractions = stack.pop()
        if left[node] != node:
            for child in (right[node], left[node]):
                child_fractions = cover_fractions.copy()
                child_fractions[feature[node]] *= cover[child] / cover[node]
                stack.append((child, child_fractions))
        elif share[node]:
            leaves.append([share[node], *cover_fractions])
    leaf_matrix = np.reshape(leaves, (-1, 1 + n_features))
    return leaf_matrix[:, 0], leaf_matrix[:, 1:]


def _add_shapley_values(
    total: np.ndarray,
    grove: SubForest,
    tree: Tree,
    values: np.ndarray,
    max_table_size: int,
) -> None:
    """Add a tree's exact Shapley values to ``total`` in place.

    ``total`` has shape (rows, features) and ``values`` has shape (features, rows).

    Each leaf's values are precomputed for every mask of unmet features, then looked up per row. A
    whole subtree takes a single lookup if its merged table has at most ``max_table_size`` entries:
    one per combination of its split outcomes and the mask of features unmet above it.
    """
    n_features, row_count = values.shape
    feature, threshold = (array.take(tree["question"]).tolist() for array in grove[:2])
    left, right, share = (tree[name].tolist() for name in ("left", "right", "share"))
    leaf_tables = _iter_leaf_shapley_values(
        *_collect_nonzero_leaves(tree, feature, n_features)
    )

    def goes_right(node: int, bit: int) -> np.ndarray:
        return (values[feature[node]] > threshold[node]) * np.uint16(1 << bit)

    # Children have higher IDs than their parent, so reverse order is bottom-up.
    split_counts = [0] * len(left)
    for node in reversed(range(len(left))):
        if left[node] != node:
            split_counts[node] = (
                1 + split_counts[left[node]] + split_counts[right[node]]
            )
    max_splits = max(0, max_table_size.bit_length() - 1 - n_features)
    masks = np.arange(2**n_features)

    def merge_subtree(node: int) -> tuple[np.ndarray, list[int]]:
        """Return a subtree's table by split outcomes and mask, and its splits, lowest bit first."""
        if left[node] == node:
            return (
                next(leaf_tables) if share[node] else np.zeros((len(masks), n_features))
            )[None], []
        (left_table, left_splits), (right_table, right_splits) = merge_subtree(
            left[node]
        ), merge_subtree(right[node])
        unmet_masks = masks | 1 << feature[node]
        table = np.empty((2, len(right_table), *left_table.shape))
        np.add(left_table, right_table.take(unmet_masks, axis=1)[:, None], out=table[0])
        np.add(left_table.take(unmet_masks, axis=1), right_table[:, None], out=table[1])
        return table.reshape(-1, len(masks), n_features), [
            *left_splits,
            *right_splits,
            node,
        ]

    stack = [(0, np.zeros(row_count, np.uint16))]
    while stack:
        node, unmet = stack.pop()
        if not share[node]:
            continue
        if split_counts[node] <= max_splits:
            table, splits = merge_subtree(node)
            for bit, split in enumerate(splits, start=n_features):
                unmet |= goes_right(split, bit)
            lookup = table.reshape(-1, n_features)
            for start in range(0, row_count, LOOKED_UP_ROWS):
                rows = slice(start, start + LOOKED_UP_ROWS)
                total[rows] += lookup.take(unmet[rows], axis=0, mode="clip")
        else:
            left_unmet = goes_right(node, feature[node])
            stack.append(
                (right[node], unmet | left_unmet ^ np.uint16(1 << feature[node]))
            )
            stack.append((left[node], unmet | left_unmet))


def explain(rows: DataFrame, key: str, forest: Forest) -> DataFrame:
    """Return one row per complete input row and ``feature``, with its Shapley ``contribution``.

    ``base_value`` and a row's contributions sum to its ``probability``. The work is partitioned by
    row block and grove, and the partial contributions are then summed per ``key``, which must be
    unique. ``rows`` is read twice, so it should be a plain scan or a checkpoint.
    """
    features = forest.features
    groves = forest.groves
    tree_count = forest.size
    if len(features) > MAX_EXPLAINED_FEATURES:
        raise ValueError(f"At most {MAX_EXPLAINED_FEATURES} features can be explained.")
    shap_cols = [f"part_{index}" for index in range(len(features))]

    def explain_block(block: pa.Table) -> pa.Table:
        values = np.stack([block[name].to_numpy() for name in features])
        grove = groves[block["grove"][0].as_py()].value
        sums = np.zeros(values.T.shape)
        for tree in grove[2]:
            _add_shapley_values(sums, grove, tree, values, max_table_size)
        contributions = (
            np.rint(sums / tree_count / CONTRIBUTION_STEP) * CONTRIBUTION_STEP
        )
        passthrough = {name: block[name] for name in (key, *features)}
        return pa.table({**passthrough, **dict(zip(shap_cols, contributions.T))})

    input_df = rows.select(key, *features).dropna()
    row_count, key_count = input_df.agg(F.count("*"), F.count_distinct(key)).first()
    if key_count < row_count:
        raise ValueError(f"The explained rows must each have their own {key}.")

    # All blocks use the same limit, so that identical rows sum the same terms in the same order.
    max_table_size = min(MOST_MERGED_LINES, row_count // ROWS_PER_MERGED_LINE)

    # Groups are few and expensive, so assign them to tasks round-robin rather than by hash.
    n_blocks = max(1, math.ceil(row_count / EXPLAINED_BLOCK_ROWS))
    max_tasks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(1, min(n_blocks * len(groves), max_tasks))
    contributions_df = (
        input_df.withColumn("grove", F.explode(F.lit(list(groves)).cast("array<int>")))
        .withColumn(
            "piece",
            F.col("grove") * n_blocks + F.pmod(F.xxhash64(key), F.lit(n_blocks)),
        )
        .withColumn("task", (F.col("piece") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "piece")
        .applyInArrow(
            explain_block,
            input_df.withColumns(dict.fromkeys(shap_cols, F.lit(0.0))).schema,
        )
        .groupBy(key)
        .agg(
            *(F.first(name).alias(name) for name in features),
            *(F.sum(shap_col).alias(shap_col) for shap_col in shap_cols),
        )
    )

    root_shares = [share for roots in forest.root_shares.values() for share in roots]
    base_value = F.lit(statistics.fmean(root_shares) if root_shares else None).cast(
        "double"
    )
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            F.col(shap_col).alias("contribution"),
        )
        for name, shap_col in zip(features, shap_cols)
    ]
    return with_scores(contributions_df, forest).select(
        key,
        F.inline(F.array(*feature_structs)),
        base_value.alias("base_value"),
        "probability",
    )


def shap_values(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the SHAP value of each feature for a sample of the field plots."""
    matrix = training_matrix(spark, data_dir)
    forest = fit_forest(matrix, "plot_id", settings)
    return explain(
        sample_rows_to_explain(matrix, "plot_id").checkpoint(), "plot_id", forest
    )


def shap_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank the features by their mean absolute contribution over every field plot.

    Ties are broken by feature name. Each plot's feature values and contributions are stored as
    ``all_explanations``, the source table for a SHAP summary plot.
    """
    matrix = training_matrix(spark, data_dir)
    forest = fit_forest(matrix, "plot_id", settings)
    folder = next_version_folder(
        spark, f"{out_dir or new_scratch_path(spark)}/all_explanations"
    )
    explain(matrix, "plot_id", forest).write.parquet(folder)

    stats_df = (
        spark.read.parquet(folder)
        .groupBy("feature")
        .agg(
            F.count("*").alias("plots"),
            F.avg("contribution").alias("mean_contribution"),
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.first("base_value").alias("base_value"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    feature_stats = {row.feature: row.asDict() for row in stats_df.collect()}
    defaults = {"plots": 0, "mean_contribution": 0.0, "mean_abs_contribution": 0.0}
    records = [
        feature_stats.get(name, {"feature": name, **defaults})
        for name in forest.features
    ]
    records.sort(
        key=lambda record: (-record["mean_abs_contribution"], record["feature"])
    )
    return spark.createDataFrame(
        [
            {**record, "position": position}
            for position, record in enumerate(records, start=1)
        ],
        """feature string, plots bigint, mean_contribution double, mean_abs_contribution double,
        position int, base_value double, mean_probability double""",
    )


# End-to-end training and evaluation


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    staged: bool = False,
    settings: ForestSettings = ForestSettings(),
    training_csv: str | None = None,
) -> DataFrame:
    """Validate the forest, fit it on all rows, and store it with its evaluation tables.

    Trains on the field plots, or on the feature table in the CSV files at ``training_csv``, or, if
    ``staged``, on the ``feature_table`` that stage two and the stream of inspected points wrote to
    ``out_dir``. CSV columns are matched by name; missing features are reported and skipped.
    Returns ``model_metrics``, which is written last: one ``value`` per ``metric`` and ``subject``.

    The AUCs and the out-of-bag accuracy are measured on held-out rows. Confusion counts, precision,
    recall and F1 are measured on the training rows and are therefore optimistic; see
    ``out_of_fold_report`` for their held-out equivalents.
    """
    out_dir = out_dir or new_scratch_path(spark)
    points_df = None
    if training_csv:
        points_df = read_feature_csv(spark, training_csv)
    elif staged:
        table = f"{out_dir}/feature_table"
        folders = list_committed_folders(spark, table)[-1:] + list_committed_folders(
            spark, f"{table}/batch=*"
        )
        if not folders:
            raise FileNotFoundError(
                f"No table is stored at {table}; run the job that writes it."
            )
        points_df = spark.read.parquet(*folders)
    if points_df is None:
        key = "plot_id"
        matrix = training_matrix(spark, data_dir)
    else:
        points_df, key = ensure_row_key(points_df)
        matrix = build_model_input(points_df, key)

    with meanwhile(spark, fit_forest, matrix, key, settings) as forest_future:
        with meanwhile(spark, out_of_bag, matrix, key, settings) as oob_future:
            cv_scores_df, metrics = cross_validate(matrix, key, settings)
            cv_report_df = report_rows(outcome_counts(cv_scores_df, "probability"))
            cv_report_df.write.parquet(
                next_version_folder(spark, f"{out_dir}/out_of_fold_report")
            )
    _, metrics["oob_accuracy", "all"] = oob_future.result()

    forest = forest_future.result()
    forest.nodes.write.parquet(next_version_folder(spark, f"{out_dir}/forest"))
    log.info(
        "Stored a forest of %d trees on %s.", forest.size, ", ".join(forest.features)
    )

    scores_df = with_scores(matrix, forest).select("label", "probability").checkpoint()
    outcomes_df = outcome_counts(scores_df, "probability").checkpoint()
    report_df = report_rows(outcomes_df)
    confusion_rows(outcomes_df).write.parquet(
        next_version_folder(spark, f"{out_dir}/confusion_matrix")
    )
    report_df.write.parquet(
        next_version_folder(spark, f"{out_dir}/classification_report")
    )
    for outcome, count in outcomes_df.first().asDict().items():
        metrics["confusion", outcome] = float(count)
    for row in report_df.where(F.col("item").isin(*study.LABEL_NAMES)).collect():
        metrics |= {
            (name, row.item): row[name] for name in ("precision", "recall", "f1")
        }

    importances_df = rank_importances(forest)
    sorted_df = importances_df.repartition(1).sortWithinPartitions("position")
    sorted_df.write.parquet(
        next_version_folder(spark, f"{out_dir}/feature_importances")
    )
    metrics |= {
        ("importance", row.feature): row.importance for row in importances_df.collect()
    }

    explanations_folder = next_version_folder(spark, f"{out_dir}/explanations")
    sample_df = sample_rows_to_explain(matrix, key).checkpoint()
    shap_df = explain(sample_df, key, forest)
    if points_df is not None:
        id_cols = [name for name in POINT_COLUMNS if name in points_df.columns]
        shap_df = points_df.select(key, *id_cols).join(F.broadcast(shap_df), key)
    shap_df.write.parquet(explanations_folder)
    explanations_df = spark.read.parquet(explanations_folder)
    mean_abs_shap = dict(
        explanations_df.groupBy("feature").agg(F.avg(F.abs("contribution"))).collect()
    )
    metrics |= {
        ("mean_abs_shap", name): mean_abs_shap.get(name, 0.0)
        for name in forest.features
    }

    metrics_df = spark.createDataFrame(
        [(metric, subject, value) for (metric, subject), value in metrics.items()],
        "metric string, subject string, value double",
    )
    metrics_folder = next_version_folder(spark, f"{out_dir}/model_metrics")
    metrics_df.repartition(1).write.parquet(metrics_folder)
    return spark.read.parquet(metrics_folder)
