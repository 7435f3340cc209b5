"""A text quality classifier: logistic regression on hashed word n-grams.

Text is tokenised into words and runs of punctuation. The features are n-grams of those tokens and
n-grams of their word shapes (case, length, and whether a token repeats the previous one). Shapes
generalise to unseen words, so all-caps text and repeated words are recognised in any language.

The model is trained online with follow-the-regularised-leader (FTRL-Proximal, McMahan et al. 2013),
whose L1 penalty leaves most weights at exactly zero. Examples are partitioned into shards of a few
megabytes that are trained in parallel, and the shard states are averaged after every epoch.
Training can resume from a saved state when new labels arrive. Scoring is one sparse dot product per
text and needs no shuffle.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline.llm.buffers import (
    GOLDEN_RATIO_64,
    concat_ranges,
    sliding_uint64,
    iter_text_batches,
    get_text_buffers,
)
from scarpline.sources.folders import ensure_checkpoint_dir

log = logging.getLogger(__name__)

FOLDS = 5
MIN_QUALITY_SCORE = 0.3

MAX_WORD_NGRAM = 2
MAX_SHAPE_NGRAM = 3

# Feature 0 is the intercept; n-grams are hashed to the remaining indices.
NUM_FEATURES = 1 << 18

# Longer runs are split into several tokens, so any text can be chunked at a token boundary.
MAX_WORD_BYTES = 64
MAX_BATCH_BYTES = 1 << 18

# Shard states are split into this many slices, which are averaged in parallel.
STATE_SLICES = 8

# Byte classes: whitespace, ASCII punctuation, and word characters (everything else).
_BLANK, _MARK, _LETTER = range(3)
_BYTES = [bytes([code]) for code in range(256)]
_BYTE_CLASSES = np.array(
    [
        _LETTER if b.isalnum() or b[0] > 127 else _MARK if b > b" " else _BLANK
        for b in _BYTES
    ],
    "u1",
)
_SHAPE_FLAGS = np.array(
    [b.islower() | b.isupper() << 1 | b.isdigit() << 2 for b in _BYTES], "u1"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``most_examples`` caps the number of distinct labelled texts, and ``bytes_per_share`` is the
    approximate shard size. ``alpha`` and ``beta`` set the per-coordinate learning rate, and ``l1``
    and ``l2`` the regularisation strengths.
    """

    most_examples: int = 40_000
    bytes_per_share: int = 8 << 20
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.05
    l2: float = 0.001
    seed: int = 42

    def leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised, linearised loss for FTRL state (z, n)."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class QualityModel(NamedTuple):
    """A sparse linear model: the non-zero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame of ``feature`` and ``weight``."""
        arrow_table = pa.table({"feature": self.features, "weight": self.weights})
        return spark.createDataFrame(arrow_table, "feature long, weight float")

    @classmethod
    def from_table(cls, df: DataFrame) -> "QualityModel":
        """Load a model from a DataFrame produced by ``to_table``."""
        arrow_table = df.toArrow().sort_by("feature")
        return cls(arrow_table["feature"].to_numpy(), arrow_table["weight"].to_numpy())


class Learner(NamedTuple):
    """The per-feature FTRL optimiser state; see ``_run_epoch``."""

    pull: np.ndarray
    squares: np.ndarray

    def model(self, config: TrainingConfig = TrainingConfig()) -> QualityModel:
        """Build the model using the ``config`` from training. A larger ``l1`` makes it sparser."""
        weights = config.leader(*self)
        return QualityModel(np.flatnonzero(weights), weights[weights != 0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the state to a DataFrame with one row per ``feature`` seen in training."""
        seen = np.flatnonzero(np.any(self, axis=0))
        arrow_table = pa.table(
            {"feature": seen, "pull": self.pull[seen], "squares": self.squares[seen]}
        )
        return spark.createDataFrame(
            arrow_table, "feature long, pull float, squares float"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Learner":
        """Load the state from a DataFrame produced by ``to_table``."""
        arrow_table = df.toArrow()
        state = np.zeros((2, NUM_FEATURES), np.float32)
        state[:, arrow_table["feature"].to_numpy()] = [
            arrow_table[name].to_numpy() for name in cls._fields
        ]
        return cls(*state)


# Feature extraction


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * GOLDEN_RATIO_64
    return (hashes ^ hashes >> np.uint64(32)) * GOLDEN_RATIO_64


def _tokenise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each token: a run of letters and digits, or of punctuation."""
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _BLANK
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    tokens_per_run = -((starts - ends) // MAX_WORD_BYTES)
    starts = concat_ranges(starts, tokens_per_run, MAX_WORD_BYTES)
    return starts, np.minimum(np.repeat(ends, tokens_per_run) - starts, MAX_WORD_BYTES)


def _extract_word_features(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a two-row array of token hashes and word shape codes."""
    if not len(starts):
        return np.zeros((2, 0), np.uint64)
    num_chunks = (lengths + 7) // 8
    first_chunks = np.cumsum(num_chunks) - num_chunks
    positions = concat_ranges(starts, num_chunks, 8)
    remaining = (np.repeat(starts + lengths, num_chunks) - positions).astype(np.uint64)
    masks = ~np.uint64(0) >> (
        np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
    )
    hashes = np.add.reduceat(
        _mix_hashes(_mix_hashes(sliding_uint64(data)[positions] & masks) + remaining),
        first_chunks,
    )

    flags = np.bitwise_or.reduceat(
        sliding_uint64(_SHAPE_FLAGS[data])[positions] & masks, first_chunks
    )
    for shift in (32, 16, 8):
        flags |= flags >> np.uint64(shift)
    first_bytes = data[starts]
    punctuation = np.where(_BYTE_CLASSES[first_bytes] == _MARK, first_bytes, 0).astype(
        np.int64
    )
    shapes = flags.astype(np.uint8) | np.frexp(lengths)[1] << 3 | punctuation << 6
    return np.stack([hashes, shapes.astype(np.uint64)])


def _grams(tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's last token index and feature index. ``rows`` maps tokens to texts."""
    hashes, shapes = tokens
    is_repeat = np.zeros(len(rows), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    shapes = _mix_hashes(~(shapes + shapes + is_repeat))
    last_tokens, features = [], []
    for unigrams, max_n in ((hashes, MAX_WORD_NGRAM), (shapes, MAX_SHAPE_NGRAM)):
        ngrams = np.zeros(len(unigrams) + 1, np.uint64)
        for offset in range(max_n):
            ngrams = _mix_hashes(ngrams[:-1] + unigrams[offset:])
            valid_starts = np.flatnonzero(rows[: len(ngrams)] == rows[offset:])
            last_tokens.append(valid_starts + offset)
            features.append(
                (ngrams[valid_starts] >> np.uint64(32)).astype(np.int64)
                % (NUM_FEATURES - 1)
                + 1
            )
    return np.concatenate(last_tokens), np.concatenate(features)


def _count_ngrams_chunked(data: np.ndarray) -> np.ndarray:
    """Count feature occurrences in one long text, chunk by chunk, in constant memory."""
    counts = np.zeros(NUM_FEATURES, np.int64)
    context = np.zeros((2, 0), np.uint64)
    offset = 0
    while offset < len(data):
        chunk = data[offset : offset + MAX_BATCH_BYTES]
        starts, lengths = _tokenise(chunk, np.array([0, len(chunk)]))
        offset += len(chunk)
        if offset < len(data) and _BYTE_CLASSES[chunk[-1]] != _BLANK:
            offset = offset - lengths[-1]
            starts = starts[:-1]
            lengths = lengths[:-1]
        tokens = np.hstack([context, _extract_word_features(chunk, starts, lengths)])
        last_tokens, features = _grams(tokens, np.zeros(tokens.shape[1], np.int8))
        counts += np.bincount(
            features[last_tokens >= context.shape[1]], minlength=NUM_FEATURES
        )
        context = tokens[:, -max(MAX_WORD_NGRAM, MAX_SHAPE_NGRAM) :]
    return counts


def vectorise_texts(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sparse vectors as (slice of ``texts``, row starts, feature indices, values).

    An n-gram's value is the square root of its relative frequency, so the n-gram vector has unit
    norm regardless of text length. Each row starts with the intercept, which has the value 1.
    """
    for batch_slice in iter_text_batches(texts, MAX_BATCH_BYTES):
        data, offsets = get_text_buffers(texts[batch_slice])
        if len(data) > MAX_BATCH_BYTES:
            counts = _count_ngrams_chunked(data)
            keys = np.append(0, np.flatnonzero(counts))
            counts = counts[keys]
        else:
            starts, lengths = _tokenise(data, offsets)
            rows = np.searchsorted(offsets, starts, "right") - 1
            last_tokens, features = _grams(
                _extract_word_features(data, starts, lengths), rows
            )
            intercept_keys = np.arange(len(offsets) - 1) * NUM_FEATURES
            keys = np.append(
                intercept_keys, rows[last_tokens] * NUM_FEATURES + features
            )
            keys, counts = np.unique(keys, return_counts=True)
        rows, features = np.divmod(keys, NUM_FEATURES)
        row_starts = np.flatnonzero(features == 0)
        counts[row_starts] = 0
        values = np.sqrt(
            counts / np.maximum(np.add.reduceat(counts, row_starts), 1)[rows]
        )
        values[row_starts] = 1.0
        yield batch_slice, row_starts, features, values


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


# Training


def _select_training_examples(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``text`` and ``label`` rows, adding a shard ID (``share``) and random key (``draw``).

    Sampling is done on hashes, so only the sampled texts are shuffled.
    """
    texts = texts.withColumn("digest", F.xxhash64("text"))
    sampled = (
        texts.select("id", "digest", F.octet_length("text").alias("size"))
        .distinct()
        .join(labels.distinct().hint("merge"), "id")
        .select("digest", "size", "label")
        .distinct()
        .withColumn("draw", F.xxhash64("digest", "label", F.lit(config.seed)))
        .orderBy("draw")
        .limit(config.most_examples)
        .checkpoint()
    )
    num_examples, total_bytes = sampled.agg(F.count("*"), F.sum("size")).first()
    log.info("Learning quality from %d labelled texts.", num_examples)
    num_shards = math.ceil((total_bytes or 1) / config.bytes_per_share)
    return (
        texts.join(F.broadcast(sampled), "digest")
        .select("draw", "text", "label")
        .dropDuplicates(["draw"])
        .withColumn("share", F.pmod("draw", F.lit(num_shards)))
        .repartition(2 * num_shards, "share")
        .checkpoint()
    )


def _iter_labelled_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (shard ID, label, feature indices, values) for each example."""
    for batch in batches:
        shard_ids = batch["share"].to_numpy()
        labels = batch["label"].to_numpy()
        for batch_slice, row_starts, *sparse_arrays in vectorise_texts(batch["text"]):
            vectors = (np.split(array, row_starts[1:]) for array in sparse_arrays)
            yield from zip(shard_ids[batch_slice], labels[batch_slice], *vectors)


def _run_epoch(
    examples: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and average the resulting states.

    The state has two rows, the FTRL accumulators: z (``pull``), each weight's gradient sum minus
    the proximal terms, and n (``squares``), its sum of squared gradients.
    """

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_examples in groupby(
            _iter_labelled_vectors(batches), itemgetter(0)
        ):
            shard_state = state.copy()
            z, n = shard_state
            for _, label, features, values in shard_examples:
                n_old = n[features]
                weights = config.leader(z[features], n_old)
                gradients = (_sigmoid((values * weights).sum()) - label) * values
                n_new = n_old + gradients * gradients
                proximal = (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha * weights
                z[features] += gradients - proximal
                n[features] = n_new
            slices = list(shard_state.reshape(STATE_SLICES, -1))
            shard_ids = [shard_id] * STATE_SLICES
            yield pa.record_batch(
                {"slice": range(STATE_SLICES), "share": shard_ids, "state": slices}
            )

    def average_states(states: pa.Table) -> pa.Table:
        # Sort by shard so that the floating-point sum is deterministic.
        stacked = np.stack(states.sort_by("share")["state"].to_numpy())
        return pa.table({"slice": states["slice"][:1], "state": [stacked.mean(axis=0)]})

    means = (
        examples.sortWithinPartitions("share", "draw")
        .mapInArrow(train_shards, "slice long, share long, state array<float>")
        .groupBy("slice")
        .applyInArrow(average_states, "slice long, state array<float>")
        .toArrow()
        .sort_by("slice")
    )
    return (
        np.concatenate(means["state"].to_numpy()).reshape(state.shape)
        if len(means)
        else state
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a binary classifier on the documents that ``labels`` marks as 0 or 1.

    The ID is used only as the join key. Null IDs and labels other than 0 or 1 are ignored, and null
    text is treated as empty. Examples are deduplicated on text and label. If there are more than
    ``config.most_examples``, a seeded sample is used. The model does not depend on row order or
    partitioning. With no examples, it scores every text 0.5.
    """
    columns = id_column, text_column, label_column
    return train_quality_learner(documents, labels, None, config, *columns).model(
        config
    )


def train_quality_learner(
    documents: DataFrame,
    labels: DataFrame,
    initial_state: Learner | None = None,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Learner:
    """Train like ``fit_quality_model``, warm-starting from ``initial_state`` if given.

    Weights with many past updates change slowly, while those of unseen n-grams adapt quickly. A new
    type of low-quality text can therefore be learned from its own labels, without the earlier
    training data. The example limit applies per call. With no examples, the state is unchanged.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    row_id = F.col(id_column).alias("id")
    label = F.col(label_column).cast("double").alias("label")
    examples = _select_training_examples(
        documents.select(
            row_id, F.coalesce(text_column, F.lit("")).cast("binary").alias("text")
        ),
        labels.select(row_id, label).filter(F.col("label").isin(0, 1)),
        config,
    )
    state = (
        np.stack(initial_state)
        if initial_state
        else np.zeros((2, NUM_FEATURES), np.float32)
    )
    for _ in range(config.epochs):
        state = _run_epoch(examples, state, config)
    return Learner(*state)


# Scoring


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text has label 1, without a shuffle.

    Very long texts are processed in chunks, which does not affect the result. Null, empty and blank
    texts are scored by the intercept alone. Identical texts get identical scores, duplicate rows
    are kept, and empty input gives empty output. Other columns are preserved; an existing ``score``
    column is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(NUM_FEATURES)
        weights[model.features] = model.weights
        for texts in batches:
            margins = np.zeros(len(texts))
            for batch_slice, row_starts, features, values in vectorise_texts(texts):
                margins[batch_slice] = np.add.reduceat(
                    weights[features] * values, row_starts
                )
            yield pa.array(_sigmoid(margins))

    return documents.withColumn("score", score(F.col(text_column).cast("binary")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model trained with one fifth of the documents held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality_model(documents, labels.filter(~is_held_out))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
