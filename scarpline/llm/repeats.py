"""Exact substring deduplication using a suffix array built with prefix-free parsing.

*Parsing.* A rolling hash is computed over each text. A window of about half the minimum repeat
length is a trigger if its minimum hash is at either end. This depends only on the window's content,
yet guarantees a trigger in every substring of the minimum length. A phrase runs from just after the
start of one trigger to the end of the next, so no phrase suffix that contains its trigger is a
prefix of another.

*Sorting.* A corpus suffix is a phrase suffix followed by a suffix of the parse. Its sort position
is therefore determined by two ranks: that of the phrase suffix in the dictionary, which is sorted
once however often the phrase occurs, and that of the parse suffix, which is sorted as a sequence
of phrase ranks. Suffixes are compared only up to the minimum length, and a suffix that matches its
neighbour up to that length starts a repeat.

*Partitioning.* Equal substrings share their first trigger, so the sort splits into independent
groups, one per trigger. A group with a single phrase needs no sorting, and its bytes are never
shuffled. A hot group is split into pieces that are sorted separately, and their distinct suffixes
are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scarpline.llm.buffers import (
    GOLDEN_RATIO_64,
    concat_ranges,
    sliding_uint64,
    iter_text_batches,
    get_text_buffers,
)
from scarpline.sources.folders import ensure_checkpoint_dir

MIN_REPEAT_BYTES = 200
HASHED_BYTES = 8
PARSED_BYTES_AT_ONCE = 1 << 18

# Target number of phrases that a task sorts together in one bucket.
PHRASES_PER_BUCKET = 30_000

# A hot trigger must end more than 1/N of the shared phrases, which caps the hot triggers at N.
MAX_HOT_TRIGGERS = 100_000

PHRASE_SCHEMA = (
    "trigger long, trigger_check long, piece int, doc_key long, text_key int, start int, "
    "end int, lead int, context binary, cuts binary"
)
SPAN_SCHEMA = (
    "doc_key long, text_key int, start int, end int, is_repeat boolean, suffix binary"
)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    piece_phrases: int = 1024,
) -> DataFrame:
    """Add the ``removed`` UTF-8 byte ranges (start, end) and the ``kept`` bytes of each text.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs at
    another position, in the same or another document. Occurrences may overlap, and all of them are
    removed. A range may split a multi-byte character, so ``kept`` is binary. A trigger with more
    than ``piece_phrases`` occurrences is sorted in pieces, which does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Each row is
    a separate document, even if its id is null or duplicated, so duplicate rows count as repeats of
    each other. Empty input gives empty output. Other columns are preserved; existing ``removed`` or
    ``kept`` columns are replaced. A very long text is hashed in chunks but deduplicated as a whole,
    so a single task must hold the text and its phrases.
    """
    if min_bytes < 2 * HASHED_BYTES:
        raise ValueError(f"Repeats must be at least {2 * HASHED_BYTES} bytes long.")
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    width = (min_bytes + HASHED_BYTES + 1) // 2
    reach = min_bytes - width
    text = F.col(text_column)
    doc_key = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text))

    # Parse all texts and collect, per document, the triggers that occur more than once overall.
    doc_triggers = documents.select(
        doc_key.alias("doc_key"), text.alias("text")
    ).mapInArrow(
        lambda batches: _count_triggers(batches, width),
        "doc_key long, trigger long, count long",
    )
    counts = doc_triggers.groupBy("trigger").agg(F.sum("count").alias("count"))
    repeated_triggers = counts.filter(F.col("count") > 1).checkpoint()
    phrase_count = repeated_triggers.agg(F.sum("count")).first()[0] or 0
    shared_triggers = (
        _with_salt_counts(doc_triggers, repeated_triggers, phrase_count, piece_phrases)
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct("trigger", "pieces")).alias("triggers"))
    )

    # Both joins with the documents use the same join key so that they can reuse one shuffle.
    phrases = (
        documents.select(id_column, text_column)
        .join(shared_triggers.hint("merge"), doc_key == shared_triggers["doc_key"])
        .select(
            doc_key.alias("doc_key"),
            F.hash(text).alias("text_key"),
            text.alias("text"),
            "triggers",
        )
        .mapInArrow(
            lambda batches: _extract_phrases(batches, width, reach), PHRASE_SCHEMA
        )
    )
    # Assign buckets to partitions round-robin; hash partitioning so few keys would cause skew.
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_tasks * max(
        1, math.ceil(phrase_count / (num_tasks * PHRASES_PER_BUCKET))
    )
    bucket_id = F.pmod(F.xxhash64("trigger", "piece"), F.lit(num_buckets)).cast("int")
    candidate_spans = (
        phrases.withColumn("bucket", bucket_id)
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _find_spans(bucket, width, reach), SPAN_SCHEMA)
    )

    # Each piece of a hot group emits its distinct suffixes; one found in two pieces is a repeat.
    is_resolved = F.col("suffix").isNull()
    suffix_window = Window.partitionBy("suffix", F.when(is_resolved, F.col("doc_key")))
    spans = (
        candidate_spans.withColumn("namings", F.count("suffix").over(suffix_window))
        .filter(F.col("is_repeat") | (F.col("namings") > 1))
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct("start", "end", "text_key")).alias("spans"))
        .select(F.struct("doc_key", "spans").alias("removed"))
    )

    @F.arrow_udf("runs array<struct<start: int, end: int>>, kept binary")
    def remove_spans(
        texts: pa.Array, text_keys: pa.Array, sorted_spans: pa.Array
    ) -> pa.Array:
        return _remove_spans(texts, text_keys, sorted_spans)

    return (
        documents.drop("removed", "kept")
        .join(spans.hint("merge"), doc_key == F.col("removed.doc_key"), "left")
        .withColumn(
            "removed", remove_spans(text, F.hash(text), F.sort_array("removed.spans"))
        )
        .withColumns({"removed": F.col("removed.runs"), "kept": F.col("removed.kept")})
    )


def _with_salt_counts(
    doc_triggers: DataFrame,
    repeated_triggers: DataFrame,
    phrase_count: int,
    piece_phrases: int,
) -> DataFrame:
    """Return each document's repeated triggers and the number of ``pieces`` each is sorted in.

    Hot triggers are salted, with one salt per piece. The salt is XORed into the join key; a key
    collision is harmless, as it only matches a document with a trigger that it does not contain.
    """
    is_hot = F.col("count") > max(piece_phrases, phrase_count // MAX_HOT_TRIGGERS)
    pieces = F.ceil(F.col("count") / piece_phrases)
    key = F.col("trigger").bitwiseXOR(F.col("salt")).alias("key")
    hot_triggers = repeated_triggers.filter(is_hot).select(
        "trigger", pieces.alias("salts")
    )
    salted = (
        doc_triggers.join(F.broadcast(hot_triggers), "trigger", "left")
        .withColumn(
            "salt", F.pmod(F.xxhash64("doc_key"), F.coalesce("salts", F.lit(1)))
        )
        .select("doc_key", key)
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, pieces - 1).otherwise(0))
    exploded = repeated_triggers.withColumn("salt", F.explode(salts))
    return salted.join(
        exploded.select(key, "trigger", pieces.alias("pieces")).hint("merge"), "key"
    )


def _trigger_starts(data: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of ``width``-byte windows whose minimum hash is at either end."""
    hashes = ((sliding_uint64(data) * GOLDEN_RATIO_64) >> np.uint64(32)).astype(
        np.uint32
    )
    window = width - HASHED_BYTES + 1
    minima, covered = hashes, 1
    while covered < window:
        shift = min(covered, window - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    starts = np.flatnonzero(
        (minima == hashes[: len(minima)]) | (minima == hashes[window - 1 :])
    )
    return starts[starts + width <= len(data)]


def _find_triggers(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each trigger's start offset, row index and 128-bit digest as two integers."""
    starts = np.concatenate(
        [
            pos
            + _trigger_starts(data[pos : pos + PARSED_BYTES_AT_ONCE + width - 1], width)
            for pos in range(0, len(data) + 1, PARSED_BYTES_AT_ONCE)
        ]
    )
    rows = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + width <= bounds[rows + 1]
    starts, rows, content = starts[in_bounds], rows[in_bounds], data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(content[pos : pos + width]) for pos in starts.tolist()
    ]
    return starts, rows, np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _count_triggers(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each trigger per document."""
    for batch in batches:
        for chunk in iter_text_batches(batch["text"], PARSED_BYTES_AT_ONCE):
            _, rows, digests = _find_triggers(
                *get_text_buffers(batch["text"][chunk]), width
            )
            columns = {
                "doc_key": batch["doc_key"][chunk].take(rows),
                "trigger": digests[:, 0],
            }
            groups = pa.table(columns).group_by(list(columns), use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _extract_phrases(
    batches: Iterator[pa.RecordBatch], width: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per phrase that ends in one of the shared ``triggers``.

    ``context`` holds the ``lead`` bytes of the phrase before the trigger, then up to ``reach``
    bytes of the following phrases: enough to cover a minimum-length repeat containing the trigger.
    ``cuts`` holds the boundaries between those phrases.

    Runs of a repeated word or line produce many identical rows. These are deduplicated, and the
    span they cover is emitted as an extra row with ``start``, ``end`` and a null context.
    """
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in iter_text_batches(batch["text"], PARSED_BYTES_AT_ONCE)
        ):
            data, bounds = get_text_buffers(chunk["text"])
            starts, rows, digests = _find_triggers(data, bounds, width)
            phrase_starts = np.maximum(np.append(-1, starts)[:-1] + 1, bounds[rows])
            phrase_ends = starts + width

            shared_triggers = chunk["triggers"].flatten().sort(by="trigger")
            triggers, pieces = (field.to_numpy() for field in shared_triggers.flatten())
            match_idx = np.minimum(
                np.searchsorted(triggers, digests[:, 0]), len(triggers) - 1
            )
            is_shared = triggers[match_idx] == digests[:, 0]
            starts, rows, digests = (
                starts[is_shared],
                rows[is_shared],
                digests[is_shared],
            )
            phrase_starts, pieces = (
                phrase_starts[is_shared],
                pieces[match_idx[is_shared]],
            )

            content, ends = data.tobytes(), np.minimum(
                starts + width + reach, bounds[rows + 1]
            )
            contexts = [
                content[start:pos] + content[pos + width : end]
                for start, pos, end in zip(
                    phrase_starts.tolist(), starts.tolist(), ends.tolist()
                )
            ]
            leads, seen = starts - phrase_starts, {}
            keys = zip(*digests.T.tolist(), leads.tolist(), contexts)
            first_idx = np.array(
                [seen.setdefault(key, i) for i, key in enumerate(keys)], np.int64
            )

            doc_keys = chunk["doc_key"].to_numpy()[rows]
            offsets = starts - bounds[rows]
            hashes = (
                (doc_keys * 31 + offsets).view(np.uint64) * GOLDEN_RATIO_64
            ) >> np.uint64(33)
            phrases = {
                "trigger": digests[:, 0],
                "trigger_check": digests[:, 1],
                "piece": pa.array(
                    hashes.view(np.int64) % pieces, pa.int32(), mask=pieces == 1
                ),
                "doc_key": doc_keys,
                "text_key": chunk["text_key"].take(rows),
                "start": offsets.astype(np.int32),
                "end": pa.nulls(len(rows), pa.int32()),
                "lead": leads.astype(np.int32),
                "context": pa.array(contexts, pa.binary()),
            }
            is_first = first_idx == np.arange(len(first_idx))
            cuts = _pack_phrase_boundaries(
                phrase_ends, starts[is_first] + width, ends[is_first], reach
            )
            distinct = pa.table(phrases).filter(is_first).append_column("cuts", cuts)

            is_dup = (np.bincount(first_idx)[first_idx] > 1) & (
                ends - phrase_starts >= width + reach
            )
            rows, starts, ends = _merge_spans(
                rows[is_dup], phrase_starts[is_dup], ends[is_dup]
            )
            repeat_spans = {
                "trigger": chunk["doc_key"].take(rows),
                "doc_key": chunk["doc_key"].take(rows),
                "text_key": chunk["text_key"].take(rows),
                "start": (starts - bounds[rows]).astype(np.int32),
                "end": (ends - bounds[rows]).astype(np.int32),
            }
            result = pa.concat_tables(
                [distinct, pa.table(repeat_spans)], promote_options="default"
            )
            yield from result.to_batches()


def _pack_phrase_boundaries(
    phrase_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray, reach: int
) -> pa.Array:
    """Return the relative offsets of the phrase ends inside each span, packed as bytes."""
    first_idx = np.searchsorted(phrase_ends, starts, "right")
    counts = np.maximum(np.searchsorted(phrase_ends, ends) - first_idx, 0)
    cuts = phrase_ends[concat_ranges(first_idx, counts)] - np.repeat(starts, counts)
    cuts = cuts.astype(np.min_scalar_type(reach))
    offsets = (np.append(0, np.cumsum(counts)) * cuts.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cuts.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted spans that overlap or touch within a text. Offsets are global across texts."""
    ends = np.maximum.accumulate(ends)
    is_run_start = (starts > np.append(-1, ends)[:-1]) | (np.diff(rows, prepend=-1) > 0)
    return rows[is_run_start], starts[is_run_start], ends[np.roll(is_run_start, -1)]


def _find_spans(bucket: pa.Table, width: int, reach: int) -> pa.Table:
    """Return a bucket's known repeat spans plus the spans found by sorting its phrases."""
    known_repeats = bucket.filter(bucket["context"].is_null())
    spans = known_repeats.select(["doc_key", "text_key", "start", "end"])
    spans = spans.append_column("is_repeat", pa.repeat(True, len(known_repeats)))
    spans = spans.append_column("suffix", pa.nulls(len(known_repeats), pa.binary()))
    if len(known_repeats) == len(bucket):
        return spans
    phrases = bucket.filter(bucket["context"].is_valid())
    return pa.concat_tables([spans, _order_suffixes(phrases, width, reach)])


def _to_sort_keys(
    groups: np.ndarray, matrix: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build one sort key per row of zero-padded bytes, ordering by group, bytes, then length."""
    prefix, suffix = (
        part.astype(">u4").view(np.uint8).reshape(-1, 4) for part in (groups, lengths)
    )
    return np.hstack([prefix, matrix, suffix]).view(f"S{matrix.shape[1] + 8}").ravel()


def _rank_phrases(
    data: np.ndarray,
    tail_starts: np.ndarray,
    tail_lens: np.ndarray,
    cuts: pa.Array,
    reach: int,
) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted dictionary of tail phrases, and each parse suffix encoded as their ranks.

    A tail is the part of a context after the trigger. Phrases are only compared after equal
    triggers, so each is stored without the trigger it shares with the previous phrase. Rank 0 is
    the empty phrase, which pads the shorter suffixes.
    """
    packed, bounds = get_text_buffers(cuts)
    offsets = packed.view(np.min_scalar_type(reach))
    offsets, bounds = offsets.astype(np.int64), bounds // offsets.itemsize
    counts = np.diff(bounds) + 1
    edges = [
        np.insert(offsets, bounds[:-1], 0),
        np.insert(offsets, bounds[1:], tail_lens),
    ]
    edges = np.append(
        [0, 0], np.stack(edges, axis=1) + np.repeat(tail_starts, counts)[:, None]
    )
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
    phrases = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)[::2]

    encoded = phrases.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    parse = np.zeros((len(tail_starts), counts.max()), ">u4")
    ranks = np.argsort(order)[encoded.indices.to_numpy()[1:]]
    parse[np.arange(counts.max()) < counts[:, None]] = ranks
    return encoded.dictionary.take(order), parse


def _build_suffix_array(
    groups: np.ndarray, dictionary: pa.Array, parse: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the parse and its longest common prefix (LCP) array in bytes.

    No complete phrase is a prefix of another, so rank order equals byte order. The LCP of adjacent
    entries covers their equal leading phrases plus the common prefix of the first differing pair.
    """
    order = np.argsort(
        _to_sort_keys(groups, parse.view(np.uint8), np.count_nonzero(parse, axis=1))
    )
    prev, curr = parse[order[:-1]], parse[order[1:]]
    matches = np.logical_and.accumulate(prev == curr, axis=1)
    first_mismatch = np.arange(len(matches)), matches.argmin(axis=1)
    left, right = (
        np.where(matches[:, -1], 0, ranks[first_mismatch]) for ranks in (prev, curr)
    )

    phrase_bytes, bounds = get_text_buffers(dictionary)
    sizes = np.diff(bounds)
    depth = sizes.max() + 1
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(phrase_bytes, (0, depth)), depth
    )
    is_past_end = np.arange(depth) >= np.minimum(sizes[left], sizes[right])[:, None]
    differs = (windows[bounds[left]] != windows[bounds[right]]) | is_past_end
    return order, sizes[prev].sum(axis=1, where=matches) + differs.argmax(axis=1)


def _order_suffixes(bucket: pa.Table, width: int, reach: int) -> pa.Table:
    """Sort a bucket's suffixes and return its repeat spans and hot groups' distinct suffixes."""
    data, bounds = get_text_buffers(bucket["context"].combine_chunks())
    leads = bucket["lead"].to_numpy()
    starts = bucket["start"].to_numpy()
    tail_lens = np.diff(bounds) - leads
    tail_starts = bounds[:-1] + leads
    digests = np.stack(
        [bucket["trigger"].to_numpy(), bucket["trigger_check"].to_numpy()], axis=1
    )
    groups = np.unique(digests.view("S16").ravel(), return_inverse=True)[1]
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, reach), reach)
    reversed_leads = windows[tail_starts][:, ::-1] * (np.arange(reach) < leads[:, None])
    cuts = bucket["cuts"].combine_chunks()
    parse_order, lcp = _build_suffix_array(
        groups, *_rank_phrases(data, tail_starts, tail_lens, cuts, reach)
    )

    # The dictionary holds each distinct phrase once. Its suffixes are ranked by increasing length,
    # reusing the previous length's ranks; suffixes of different lengths never match far enough.
    _, dictionary, phrase_ids = np.unique(
        _to_sort_keys(groups, reversed_leads, leads),
        return_index=True,
        return_inverse=True,
    )
    suffix_ranks = groups[dictionary]
    lead_bytes = np.ascontiguousarray(reversed_leads[dictionary].T)
    phrase_leads = leads[dictionary]
    parse_leads = leads[parse_order]

    is_hot = bucket["piece"].is_valid().to_numpy()
    min_lead = np.full(len(bucket), reach)
    max_lead = np.full(len(bucket), -1)
    hot_spans = []
    hashes = []
    content = data.tobytes()
    prefixes = digests.view("V16").ravel().tolist()
    for lead in range(leads.max() + 1):
        if lead:
            active = np.flatnonzero(phrase_leads >= lead)
            keys = (
                lead_bytes[lead - 1, active].astype(np.int64) << 32
                | suffix_ranks[active]
            )
            suffix_ranks[active] = np.unique(keys, return_inverse=True)[1]

        # Sort corpus suffixes by dictionary rank, then by parse rank.
        parse_ranks = np.flatnonzero(parse_leads >= lead)
        order = np.sort(
            suffix_ranks[phrase_ids[parse_order[parse_ranks]]] << 32 | parse_ranks
        )
        parse_ranks = order & 0xFFFFFFFF
        rows = parse_order[parse_ranks]
        tail_classes = np.append(0, np.cumsum(lcp < reach - lead))[parse_ranks]
        matches = (np.diff(order >> 32) == 0) & (np.diff(tail_classes) == 0)
        is_repeat = np.append(False, matches) | np.append(matches, False)
        repeats = rows[is_repeat]
        min_lead[repeats], max_lead[repeats] = np.minimum(min_lead[repeats], lead), lead

        should_emit = is_hot[rows] & np.append(True, ~matches)
        rows = rows[should_emit]
        first = starts[rows] - lead
        hot_spans.append([rows, first, first + width + reach, is_repeat[should_emit]])
        hashes += [
            (
                xxhash.xxh3_128_digest(prefixes[row] + content[pos : pos + reach], lead)
                if tail_len >= reach - lead
                else None
            )
            for row, pos, tail_len in zip(
                *(v.tolist() for v in (rows, tail_starts[rows] - lead, tail_lens[rows]))
            )
        ]

    # All repeats that start in a phrase contain its trigger, so their union is a single span.
    rows = np.flatnonzero(max_lead >= 0)
    first = starts[rows] - max_lead[rows]
    last = starts[rows] - min_lead[rows]
    repeat_spans = [rows, first, last + width + reach, np.ones_like(rows)]
    rows, first, end, is_repeat = np.hstack([*hot_spans, repeat_spans])
    return pa.table(
        {
            "doc_key": bucket["doc_key"].take(rows),
            "text_key": bucket["text_key"].take(rows),
            "start": first.astype(np.int32),
            "end": end.astype(np.int32),
            "is_repeat": is_repeat.astype(bool),
            "suffix": pa.array(
                hashes + [None] * (len(rows) - len(hashes)), pa.binary()
            ),
        }
    )


def _remove_spans(
    texts: pa.Array, text_keys: pa.Array, sorted_spans: pa.ListArray
) -> pa.StructArray:
    """Merge each text's spans into maximal runs and remove those byte ranges from the text."""
    data, bounds = get_text_buffers(texts)
    spans = sorted_spans.flatten()
    rows = np.repeat(
        np.arange(len(texts)), sorted_spans.value_lengths().fill_null(0).to_numpy()
    )
    # Documents with the same id are joined to each other's spans, so filter by text hash.
    matches_text = spans.field("text_key").to_numpy() == text_keys.to_numpy()[rows]
    spans, rows = spans.filter(matches_text), rows[matches_text]
    starts, ends = (
        spans.field(name).to_numpy() + bounds[rows] for name in ("start", "end")
    )
    rows, starts, ends = _merge_spans(rows, starts, ends)

    run_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    runs = pa.StructArray.from_arrays(
        [(offsets - bounds[rows]).astype(np.int32) for offsets in (starts, ends)],
        ["start", "end"],
    )
    content = memoryview(data)
    gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    kept_bytes = b"".join(content[start:end] for start, end in gaps)
    kept_bounds = bounds - np.append(0, np.cumsum(ends - starts))[run_bounds]
    buffers = [
        None,
        pa.py_buffer(kept_bounds.astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(run_bounds.astype(np.int32), runs),
            pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        ],
        ["runs", "kept"],
    )


def repeat_removal_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes removed per document as 200-byte repeats, and a SHA-256 of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(documents).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
