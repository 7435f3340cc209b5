"""Language identification with sparse multinomial logistic regression.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. The model is
trained online with follow-the-regularised-leader (FTRL-Proximal), whose L1 penalty leaves most
weights at exactly zero. Each task trains on its own partition of the examples, and the optimiser
states are averaged after every epoch. Probabilities are calibrated by temperature scaling on
held-out examples.
"""

import codecs
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline.llm.buffers import concat_ranges, iter_text_batches, get_text_buffers
from scarpline.sources.folders import ensure_checkpoint_dir

UNDETERMINED = "und"
FOLDS = 5

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# Each example updates at most this many languages, those with the largest prediction errors. This
# keeps the optimiser state sparse regardless of the number of languages.
MAX_UPDATED_LANGUAGES = 16

# The row index and feature are packed into one 32-bit key, which limits the texts per batch.
MAX_BATCH_TEXTS = 1 << (32 - FEATURE_BITS)
MAX_BATCH_BYTES = 1 << 17

# 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language identification model.

    ``most_examples`` caps the labelled rows used for training and calibration, with an equal quota
    per language. Document frequencies are computed over all labelled rows. ``alpha`` and ``beta``
    control the per-coordinate learning rate, and ``l1`` and ``l2`` are the regularisation
    strengths.
    """

    most_examples: int = 8000
    examples_per_task: int = 1000
    calibration_share: float = 0.2
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: language labels, per-feature IDF and a sparse weight matrix.

    The non-zero ``weights`` are stored in CSR format, with one row per feature. ``offsets`` marks
    where each feature's weights start, and ``owners`` holds the language index of each weight.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        logits = np.zeros((len(texts), len(self.languages)))
        for rows, starts, features, values in _tf_idf(texts, self.idf):
            weight_starts = self.offsets.take(features)
            counts = self.offsets.take(features + 1) - weight_starts
            weight_indices = concat_ranges(weight_starts, counts)
            batch_logits = logits[rows[0] : rows[-1] + 1]
            row_offsets = np.repeat(
                (rows - rows[0]) * batch_logits.shape[1],
                np.add.reduceat(counts, starts),
            )
            products = self.weights.take(weight_indices) * np.repeat(values, counts)
            batch_logits.flat = np.bincount(
                row_offsets + self.owners.take(weight_indices),
                products,
                batch_logits.size,
            )
        return logits / self.temperature


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _collapse_separators(
    chars: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of ASCII non-letters to one space; return the code points and their rows."""
    is_separator = (chars < ord("a")) | ((chars > ord("z")) & (chars < 128))
    keep_mask = np.append(
        True, ~(is_separator[1:] & is_separator[:-1]) | (rows[1:] != rows[:-1])
    )
    return np.where(is_separator, np.uint32(32), chars)[keep_mask], rows[keep_mask]


def _ngram_keys(chars: np.ndarray, rows: np.ndarray, overlap: int = 0) -> np.ndarray:
    """Return a packed (row, feature) key per n-gram ending after the first ``overlap`` characters."""
    keys = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ chars[offset:]) * _HASH_MULTIPLIER
        is_valid = rows[: len(hashes)] == rows[offset:]
        is_valid[: max(0, overlap - offset)] = False
        keys.append((rows[offset:] | hashes >> (32 - FEATURE_BITS))[is_valid])
    return np.concatenate(keys)


def _count_ngrams_chunked(data: np.ndarray) -> np.ndarray:
    """Count the features of one long text in chunks to keep memory usage bounded."""
    counts = np.zeros(NUM_FEATURES, np.int64)
    prev_chars = _code_points("")
    chunks = np.split(data, range(MAX_BATCH_BYTES, len(data), MAX_BATCH_BYTES))
    for text in codecs.iterdecode(map(bytes, chunks), "utf-8"):
        chars = np.append(prev_chars, _code_points(text))
        chars, rows = _collapse_separators(chars, np.zeros_like(chars))
        counts += np.bincount(
            _ngram_keys(chars, rows, len(prev_chars)), minlength=NUM_FEATURES
        )
        prev_chars = chars[1 - MAX_NGRAM_LENGTH :]
    return counts


def _count_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row, feature, count) arrays, sorted by row and feature.

    Texts are lowercased and padded with a space on each side. ASCII non-letters count as spaces.
    """
    for batch_start in range(0, len(texts), MAX_BATCH_TEXTS):
        batch = texts[batch_start : batch_start + MAX_BATCH_TEXTS]
        for block in iter_text_batches(batch, MAX_BATCH_BYTES):
            lowercased = pc.utf8_lower(batch[block].cast(pa.string()).fill_null(""))
            padded = pc.binary_join_element_wise("", lowercased, "", " ")
            data, _ = get_text_buffers(padded)
            if len(padded) == 1 and len(data) > MAX_BATCH_BYTES:
                counts = _count_ngrams_chunked(data)
                unique_keys = np.flatnonzero(counts)
                counts = counts[counts > 0]
            else:
                lengths = pc.utf8_length(padded).to_numpy()
                rows = np.repeat(
                    np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS, lengths
                )
                keys = np.sort(
                    _ngram_keys(
                        *_collapse_separators(_code_points(str(data, "utf-8")), rows)
                    )
                )
                run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                unique_keys = keys[run_starts].astype(np.int64)
                counts = np.diff(run_starts, append=len(keys))
            yield batch_start + block.start + (
                unique_keys >> FEATURE_BITS
            ), unique_keys & NUM_FEATURES - 1, counts


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of sparse L2-normalised TF-IDF vectors as (rows, row starts, features, values)."""
    for rows, features, counts in _count_ngrams(texts):
        values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        norms = np.sqrt(np.add.reduceat(values * values, starts))
        yield rows[starts], starts, features, values / norms[rows - rows[0]]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _ftrl_weights(z: np.ndarray, n: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Compute the weights from the FTRL accumulators ``z`` and ``n``.

    The result minimises the accumulated linearised losses plus the elastic-net penalty.
    """
    soft_thresholded = z - np.clip(z, -config.l1, config.l1)
    return -soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def fit_language_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on the labelled rows whose text contains at least one letter.

    Only the text and label columns are read, and examples are deduplicated on both. The model does
    not depend on row order or partitioning. If no rows are usable, the model has no languages.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    labelled_df = documents.select(
        F.make_valid_utf8(text_column).alias("text"), F.col(label_column).alias("label")
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    row_hash = F.xxhash64("text", "label", F.lit(config.seed))
    label_counts = labelled_df.groupBy("label").agg(F.approx_count_distinct(row_hash))
    label_counts = dict(sorted(label_counts.take(config.most_examples + 1)))
    if len(label_counts) > config.most_examples:
        raise ValueError(
            "Every language needs an example; raise Training.most_examples."
        )
    languages = tuple(label_counts)
    if not languages:
        empty = np.zeros(0, np.int64)
        return LanguageModel(
            (), np.ones(NUM_FEATURES), np.zeros(NUM_FEATURES + 1, int), empty, empty
        )

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for _, features, _ in _count_ngrams(batch["text"]):
                np.add.at(counts, features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    doc_freq_table = (
        labelled_df.select("text")
        .mapInArrow(count_doc_freqs, "feature long, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[doc_freq_table["feature"].to_numpy()] = doc_freq_table[
        "documents"
    ].to_numpy()
    # Every padded text contains a space, so the maximum document frequency is the document count.
    idf = (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)

    quota = config.most_examples / len(languages)
    sample_rates = F.create_map(
        *(F.lit(x) for lang in languages for x in (lang, quota / label_counts[lang]))
    )
    sampled_df = labelled_df.withColumn("draw", row_hash).filter(
        F.pmod("draw", F.lit(2**30)) < 2**30 * sample_rates[F.col("label")]
    )
    sampled_df = sampled_df.dropDuplicates(["draw"]).checkpoint()
    selected_hashes_df = (
        sampled_df.select("draw").orderBy("draw").limit(config.most_examples)
    )
    num_examples, max_hash = selected_hashes_df.agg(F.count("*"), F.max("draw")).first()
    examples_df = sampled_df.filter(F.col("draw") <= F.lit(max_hash))

    # Exclude rare languages from the calibration split, as they need every example for training.
    is_common = F.col("label").isin(
        [lang for lang in languages if min(label_counts[lang], quota) >= 20]
    )
    is_held_out = (
        F.pmod(F.xxhash64("draw"), F.lit(1000)) < 1000 * config.calibration_share
    )
    num_tasks = max(
        1,
        math.ceil(
            num_examples * (1 - config.calibration_share) / config.examples_per_task
        ),
    )
    sparse_weights = _train(
        examples_df.filter(~(is_common & is_held_out)),
        languages,
        idf,
        num_tasks,
        config,
    )
    model = LanguageModel(languages, idf, *sparse_weights)
    return replace(
        model,
        temperature=_fit_temperature(
            examples_df.filter(is_common & is_held_out), model
        ),
    )


def _train(
    examples_df: DataFrame,
    languages: tuple[str, ...],
    idf: np.ndarray,
    num_tasks: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the CSR offsets, language indices and weights.

    Each weight has two accumulators: ``z`` (column ``pull``), the sum of gradients minus the
    proximal terms, and ``n`` (column ``squares``), the sum of squared gradients. State is exchanged
    only for weights that have been updated, and each task densifies only the features that occur in
    its own examples.
    """
    num_languages = len(languages)

    def run_epoch(state: pa.Table, epoch: int) -> pa.Table:
        def train_partition(partition: pa.Table) -> pa.Table:
            partition = partition.sort_by("turn")
            labels = [
                languages.index(label) for label in partition["label"].to_pylist()
            ]
            vectors = list(_tf_idf(partition["text"].combine_chunks(), idf))
            is_active = np.zeros(NUM_FEATURES, bool)
            for _, _, features, _ in vectors:
                is_active[features] = True
            local_index = np.cumsum(is_active) - 1
            active_features = np.flatnonzero(is_active)

            is_active_weight = is_active[state["weight"].to_numpy() // num_languages]
            weight_ids, *accumulators = (
                column.to_numpy() for column in state.filter(is_active_weight).columns
            )
            dense_state = np.zeros((2, len(active_features), num_languages), np.float32)
            dense_state[
                :, local_index[weight_ids // num_languages], weight_ids % num_languages
            ] = accumulators
            z, n = dense_state
            for rows, starts, features, values in vectors:
                row_entries = (
                    np.split(array, starts[1:])
                    for array in (local_index[features], values)
                )
                for row, indices, values in zip(rows, *row_entries):
                    z_old, n_old = z[indices], n[indices]
                    weights = _ftrl_weights(z_old, n_old, config)
                    errors = _softmax(values @ weights)
                    errors[labels[row]] -= 1
                    errors[np.argsort(np.abs(errors))[:-MAX_UPDATED_LANGUAGES]] = 0
                    gradients = values[:, None] * errors
                    n_new = n_old + gradients * gradients
                    proximal = (
                        (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha * weights
                    )
                    z[indices], n[indices] = z_old + gradients - proximal, n_new
            nonzero = np.nonzero(n)
            updated_state = [
                active_features[nonzero[0]] * num_languages + nonzero[1],
                z[nonzero],
                n[nonzero],
            ]
            updated_state = pa.table(updated_state, schema=state.schema)
            return pa.concat_tables([updated_state, state.filter(~is_active_weight)])

        # Sum as decimals so the result does not depend on the order in which task states arrive.
        mean_exprs = [
            (F.sum(F.col(name).cast("decimal(18, 10)")) / num_tasks)
            .cast("float")
            .alias(name)
            for name in ("pull", "squares")
        ]
        return (
            examples_df.withColumn("turn", F.xxhash64("draw", F.lit(epoch)))
            .withColumn("task", F.pmod("turn", F.lit(num_tasks)))
            .repartition(2 * num_tasks, "task")
            .groupBy("task")
            .applyInArrow(train_partition, "weight long, pull float, squares float")
            .groupBy("weight")
            .agg(*mean_exprs)
            .toArrow()
        )

    state = pa.schema(
        {"weight": "int64", "pull": "float32", "squares": "float32"}
    ).empty_table()
    for epoch in range(config.epochs):
        state = run_epoch(state, epoch)
    weight_ids, z, n = (column.to_numpy() for column in state.sort_by("weight").columns)
    weights = _ftrl_weights(z, n, config)
    features, language_indices = np.divmod(weight_ids[weights != 0], num_languages)
    offsets = np.searchsorted(features, np.arange(NUM_FEATURES + 1))
    return (
        offsets.astype(np.int32),
        language_indices.astype(np.int32),
        weights[weights != 0],
    )


def _fit_temperature(calibration_df: DataFrame, model: LanguageModel) -> float:
    """Return the softmax temperature that minimises cross-entropy on held-out examples.

    As in Platt scaling, the targets are smoothed to allow for one more error than was observed.
    Otherwise, a model that classifies every example correctly would be pushed to full confidence.
    """

    @F.arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(model.logits(texts).tolist(), pa.list_(pa.float64()))

    scored_rows = sorted(
        calibration_df.select(
            "draw", "label", compute_logits("text").alias("logits")
        ).collect()
    )
    if not scored_rows or len(model.languages) < 2:
        return 1.0
    logits = np.array([row.logits for row in scored_rows])
    logits -= logits.max(axis=1, keepdims=True)
    is_label = np.array([row.label for row in scored_rows])[:, None] == np.array(
        model.languages
    )
    smoothing = 1 / (len(scored_rows) + 2)
    targets = np.where(is_label, 1 - smoothing, smoothing / (len(model.languages) - 1))

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(np.geomspace(0.02, 50, 200), key=cross_entropy))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add each full text's predicted language as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. Rows are scored independently,
    including duplicates, and empty input produces an empty DataFrame. Very long texts are processed
    in chunks, with identical results. Other columns are preserved; existing ``lang_pred`` and
    ``score`` columns are overwritten.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = _softmax(model.logits(texts))
        predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
        scores = probabilities.max(axis=1)
        return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])

    has_letter = F.col(text_column).rlike(r"\p{L}")
    return documents.withColumn(
        "lang_pred", predict(F.make_valid_utf8(text_column))
    ).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred.language")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(has_letter, F.col("lang_pred.score")).otherwise(0.0),
        }
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of five folds from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn(
        "held_out", fold == 0
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
