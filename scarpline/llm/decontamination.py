"""Detect exact and near-duplicate benchmark items in documents with CGK embedding and LSH.

The Chakraborty-Goldenberg-Koucky (CGK) embedding is a random walk over a string. Each step emits
the byte at the pointer, then advances the pointer if a random bit derived from the step and the
byte is set. Walks over similar strings resynchronise quickly after an edit, so a small edit distance
maps to a small Hamming distance. Bit sampling then hashes a few steps into a signature on which
similar strings are likely to collide. Item-sized document windows are embedded with enough walks to
reach the target recall, and each collision with an item is verified by exact edit distance.

Embedding is expensive, so a q-gram filter first prunes windows that cannot match any item. The
filter has no false negatives and does not identify items: candidates come only from signature
collisions. Long items are indexed in parts, which only provide candidate positions for the full
item. Items too short for a window are matched exactly.
"""

import logging
import math
import string
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scarpline.llm.buffers import (
    GOLDEN_RATIO_64,
    concat_ranges,
    sliding_uint64,
    iter_text_batches,
    get_text_buffers,
)
from scarpline.sources.folders import (
    write_marker,
    qualify_path,
    new_scratch_path,
    resolve_task_file_system,
)

log = logging.getLogger(__name__)

MAX_EDIT_RATIO = 0.05
TARGET_RECALL = 0.95

# Shorter items do not fill a window, and a single edit could turn them into different words.
MIN_FUZZY_MATCH_BYTES = 24
MAX_PART_BYTES = 512

# Target index shard size. A task holds one shard in memory at a time, at up to 25 kB per part.
PARTS_PER_SHARE = 2000

# Windows start every STRIDE bytes, and items are indexed at each of the STRIDE possible shifts.
# Each item uses the largest window size that fits it at every shift.
STRIDE = 4
WINDOW_BYTES = np.array([round(20 * 1.2**power) for power in range(18)])

MAX_WALKS = 128
SIGNATURES_PER_WALK = 4
SAMPLES_PER_SIGNATURE = 6
CALIBRATION_TRIALS = 400

# A walk advances every second step on average, so at this ratio it rarely overruns the window.
STEPS_PER_BYTE = 1.8

TABLE_BITS = 23
SIEVED_BYTES_AT_ONCE = 1 << 20
WALK_BATCH_SIZE = 16_384

# Map ASCII whitespace, punctuation and control characters to a space.
_NORMALISATION_TABLE = np.array(
    [
        b if b > 127 or chr(b) in string.ascii_lowercase + string.digits else 32
        for b in range(256)
    ],
    np.uint8,
)

LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse separator runs to one space, and return bytes and offsets."""
    data, offsets = get_text_buffers(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    follows_space = np.append(True, data == 32)
    follows_space[offsets] = True
    is_dropped = (data == 32) & follows_space[:-1]
    return data[~is_dropped], offsets - np.searchsorted(
        np.flatnonzero(is_dropped), offsets
    )


def min_edit_distance(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text``.

    Uses Myers' bit-vector algorithm. ``vp``/``vn`` and ``hp``/``hn`` are the positive and negative
    vertical and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    if item in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(item):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vp = full_mask
    vn = 0
    distance = len(item)
    min_distance = len(item)
    for byte in text:
        matches = match_masks[byte] | vn
        d0 = (((matches & vp) + vp) ^ vp) | matches
        hp, hn = vn | ~(d0 | vp) & full_mask, d0 & vp
        distance += (hp >> last_bit) - (hn >> last_bit)
        if distance < min_distance:
            min_distance = distance
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = d0 & hp & full_mask
    return min_distance


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).view(np.int64)


def _low_bytes_mask(count: int) -> np.uint64:
    """Return a mask for the low ``count`` bytes of a uint64, with ``count`` clamped to [0, 8]."""
    return np.uint64((1 << 8 * max(0, min(count, 8))) - 1)


def _ngram_hashes(
    data: np.ndarray, length: int, starts: np.ndarray | slice
) -> np.ndarray:
    """Hash the ``length`` bytes at each start position, zero-padding past the end of ``data``."""
    words = sliding_uint64(np.append(data, np.zeros(length, np.uint8)))
    hashes = (words[starts] & _low_bytes_mask(length)) * GOLDEN_RATIO_64
    for offset in range(8, length, 8):
        hashes ^= words[offset:][starts] & _low_bytes_mask(length - offset)
        hashes *= GOLDEN_RATIO_64
    return hashes


class WindowIndex:
    """LSH index of window-sized items, with the number of walks calibrated to the target recall."""

    def __init__(
        self, items: list[bytes], max_edit_ratio: float, target_recall: float, seed: int
    ):
        self.items = items
        data, offsets = get_text_buffers(pa.array(items, pa.binary()))
        lengths = np.diff(offsets)
        self.budgets = (lengths * max_edit_ratio + 1e-9).astype(np.int64)
        window_sizes = WINDOW_BYTES[
            np.searchsorted(WINDOW_BYTES, lengths - STRIDE + 1, "right") - 1
        ]
        self.sizes, self.size_of_item = np.unique(window_sizes, return_inverse=True)

        # q-gram lemma: an edit changes at most q of a window's q-grams, and the rest occur in the
        # item. Use a smaller q for window sizes where no q-gram is guaranteed to remain.
        max_edits = np.array(
            [self.budgets[window_sizes == size].max() for size in self.sizes]
        )
        base_q = int(np.clip(round(0.6 / max(max_edit_ratio, 0.01)), 6, 16))
        self.gram_bytes = np.where(
            self.sizes >= base_q * (max_edits + 1), base_q, base_q * 5 // 6
        )
        self.least_grams = self.sizes - self.gram_bytes * (max_edits + 1) + 1

        # Each step's random bit is the top bit of a * byte + b. A walk's first signature samples
        # only steps guaranteed to be inside the window, so exact copies are always found.
        rng = np.random.default_rng(seed)
        self.steps = (self.sizes * STEPS_PER_BYTE).astype(np.int64)
        self.coins = rng.integers(
            1 << 16, size=(2, self.steps[-1], MAX_WALKS, 1), dtype="u2"
        )
        limits = np.stack(
            [self.sizes, *[self.steps] * (SIGNATURES_PER_WALK - 1)], axis=1
        )
        shape = (len(self.sizes), SAMPLES_PER_SIGNATURE, MAX_WALKS, SIGNATURES_PER_WALK)
        self.samples = rng.integers(limits[:, None, None, :], size=shape)

        # Calibrate on maximally edited copies: use the fewest walks that reach the target recall.
        trial_items = np.resize(rng.permutation(len(items)), CALIBRATION_TRIALS)
        copies = [self._edited(item_idx, data, rng) for item_idx in trial_items]
        self._index_items(data, offsets, MAX_WALKS, np.unique(trial_items))
        first_walks = self._first_successful_walks(trial_items, copies)
        required_walks = np.quantile(first_walks, target_recall, method="higher") + 1
        self._index_items(
            data, offsets, min(int(required_walks), MAX_WALKS), np.arange(len(items))
        )
        self.recall = float(np.mean(first_walks < self.walks))

    @cached_property
    def _grams(self) -> dict[int, tuple[np.ndarray, ...]]:
        """Map each q to its slot occupancy table, sorted q-gram hashes and window size bitmasks."""
        grams_by_length = defaultdict(list)
        for item, size_idx in zip(self.items, self.size_of_item):
            length = int(self.gram_bytes[size_idx])
            hashes = _ngram_hashes(
                np.frombuffer(item, "u1"), length, slice(len(item) - length + 1)
            )
            grams_by_length[length].append(
                [hashes, np.full_like(hashes, 1 << size_idx)]
            )
        tables = {}
        for length, pairs in grams_by_length.items():
            hashes, size_bits = np.hstack(pairs)
            grams, inverse = np.unique(hashes, return_inverse=True)
            size_masks = np.zeros_like(grams)
            is_occupied = np.zeros(1 << TABLE_BITS, bool)
            np.bitwise_or.at(size_masks, inverse, size_bits)
            is_occupied[_hash_slots(grams)] = True
            tables[length] = is_occupied, grams, size_masks.astype(np.int32)
        return tables

    def _embed(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_steps: int
    ):
        """Return the CGK embedding, indexed by step, walk and start. Walks stop at ``ends``."""
        embedding = np.empty((num_steps, self.walks, len(starts)), np.uint8)
        pointers = np.tile(starts, (self.walks, 1))
        max_pointers = ends - 1
        for emitted, multipliers, increments in zip(
            embedding, *self.coins[:, :, : self.walks]
        ):
            data.take(pointers, out=emitted, mode="wrap")
            pointers += (emitted * multipliers + increments) >> 15
            np.minimum(pointers, max_pointers, out=pointers)
        return embedding

    def _signatures(self, embedding: np.ndarray, size: int) -> np.ndarray:
        """Hash the sampled embedding bytes into an array indexed by walk, signature and window."""
        walks = np.arange(self.walks)[:, None]
        table_ids = (size * MAX_WALKS + walks) * SIGNATURES_PER_WALK + np.arange(
            SIGNATURES_PER_WALK
        )
        hashes = (
            np.repeat(
                table_ids.astype(np.uint64)[..., None], embedding.shape[2], axis=2
            )
            * GOLDEN_RATIO_64
        )
        for steps in self.samples[size, :, : self.walks]:
            hashes += embedding[steps, walks]
            hashes *= GOLDEN_RATIO_64
        return hashes

    def _index_items(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        num_walks: int,
        item_indices: np.ndarray,
    ):
        self.walks = num_walks
        window_items = np.repeat(item_indices, STRIDE)
        starts = offsets[window_items] + np.tile(np.arange(STRIDE), len(item_indices))
        size_mask = (
            self.size_of_item[window_items] == np.arange(len(self.sizes))[:, None]
        )
        keys, items = [], []
        for windows, signatures in self._sign(
            data, starts, offsets[window_items + 1], size_mask
        ):
            keys.append(signatures.ravel())
            items.append(
                np.broadcast_to(
                    window_items[windows].astype("i4"), signatures.shape
                ).ravel()
            )
        order = np.argsort(keys := np.concatenate(keys))
        self.keys, self.item_of_key = keys[order], np.concatenate(items)[order]
        self.has_key = np.zeros(1 << TABLE_BITS, bool)
        self.has_key[_hash_slots(self.keys)] = True

    def _sign(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        size_mask: np.ndarray,
    ):
        """Yield batches of window indices and their signatures.

        ``size_mask`` selects the window sizes needed at each start. A window's embedding is a prefix
        of that of any longer window with the same start, so each start is embedded only once, at
        its largest size.
        """
        max_size_idx = len(self.sizes) - 1 - size_mask[::-1].argmax(axis=0)
        order = np.argsort(max_size_idx, kind="stable")
        batch_size = max(1, WALK_BATCH_SIZE // self.walks)
        for batch_start in range(0, len(order), batch_size):
            batch = order[batch_start : batch_start + batch_size]
            num_steps = self.steps[max_size_idx[batch[-1]]]
            embedding = self._embed(data, starts[batch], ends[batch], num_steps)
            for size_idx, is_selected in enumerate(size_mask[:, batch]):
                if is_selected.any():
                    yield batch[is_selected], self._signatures(embedding, size_idx)[
                        ..., is_selected
                    ]

    def _collisions(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        size_mask: np.ndarray,
    ):
        """Yield (start, item, walk) arrays for signature collisions between windows and items."""
        for windows, signatures in self._sign(data, starts, ends, size_mask):
            walks, tables, positions = np.nonzero(self.has_key[_hash_slots(signatures)])
            keys = signatures[walks, tables, positions]
            left = np.searchsorted(self.keys, keys)
            is_hit = self.keys.take(left, mode="clip") == keys
            walks, positions, keys, left = (
                array[is_hit] for array in (walks, positions, keys, left)
            )
            counts = np.searchsorted(self.keys, keys, "right") - left
            items = self.item_of_key[concat_ranges(left, counts)].astype(np.int64)
            yield np.repeat(starts[windows[positions]], counts), items, np.repeat(
                walks, counts
            )

    def _edited(
        self, item_idx: int, alphabet: np.ndarray, rng: np.random.Generator
    ) -> bytes:
        """Return the item with its full budget of random insertions, deletions and substitutions."""
        edited = bytearray(self.items[item_idx])
        for position in sorted(
            rng.integers(len(edited), size=self.budgets[item_idx]), reverse=True
        ):
            num_deleted, num_inserted = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
            edited[position : position + num_deleted] = rng.choice(
                alphabet, num_inserted
            ).tobytes()
        return bytes(edited)

    def _first_successful_walks(
        self, trial_items: np.ndarray, copies: list[bytes]
    ) -> np.ndarray:
        """Return the first walk that matches each edited copy, or ``MAX_WALKS`` if none does.

        Only the first two windows of each copy are used, to keep the recall estimate conservative.
        """
        data, offsets = get_text_buffers(pa.array(copies, pa.binary()))
        shifts = np.arange(len(copies)) % STRIDE
        starts = concat_ranges(offsets[:-1] + shifts, np.full(len(copies), 2), STRIDE)
        size_mask = (
            np.repeat(self.size_of_item[trial_items], 2)
            == np.arange(len(self.sizes))[:, None]
        )
        first_walks = np.full(len(copies), MAX_WALKS)
        for hit_starts, items, walks in self._collisions(
            data, starts, np.repeat(offsets[1:], 2), size_mask
        ):
            rows = np.searchsorted(offsets, hit_starts, "right") - 1
            np.minimum.at(
                first_walks,
                rows[items == trial_items[rows]],
                walks[items == trial_items[rows]],
            )
        return first_walks

    def sieve(
        self, data: np.ndarray, offsets: np.ndarray, chunk_start: int
    ) -> tuple[np.ndarray, ...]:
        """Apply the q-gram filter to the windows that start in the chunk at ``chunk_start``.

        Returns the starts of the windows that pass, the end offsets of their texts, and a mask of
        their sizes. A window counts only q-grams from items with the same window size, so items of
        other sizes do not weaken the filter.
        """
        chunk_end = min(chunk_start + SIEVED_BYTES_AT_ONCE, len(data))
        chunk = data[chunk_start : chunk_end + self.sizes[-1]]
        starts_by_size = {}
        for length, (is_occupied, grams, gram_size_masks) in self._grams.items():
            hashes = _ngram_hashes(chunk, length, slice(len(chunk)))
            positions = np.flatnonzero(is_occupied.take(_hash_slots(hashes)))
            gram_indices = np.minimum(
                np.searchsorted(grams, hashes[positions]), len(grams) - 1
            )
            is_hit = grams[gram_indices] == hashes[positions]
            positions = chunk_start + positions[is_hit]
            size_bits = gram_size_masks[gram_indices[is_hit]]

            for size_idx in np.flatnonzero(self.gram_bytes == length):
                hits = positions[size_bits >> size_idx & 1 > 0]
                min_hits = self.least_grams[size_idx]
                if min_hits > 0:
                    highs = hits[: max(0, len(hits) - min_hits + 1)]
                    lows = hits[min_hits - 1 :] + length - self.sizes[size_idx]
                    lows = np.maximum(lows, np.append(chunk_start, highs + 1)[:-1])
                    starts = concat_ranges(
                        lows, np.maximum(0, np.minimum(highs + 1, chunk_end) - lows)
                    )
                else:
                    starts = np.arange(chunk_start, chunk_end)
                rows = np.searchsorted(offsets, starts, "right") - 1
                last_gram_starts = (
                    np.minimum(starts + self.sizes[size_idx], offsets[rows + 1])
                    - length
                )
                counts = np.searchsorted(hits, last_gram_starts + 1) - np.searchsorted(
                    hits, starts
                )
                starts_by_size[size_idx] = starts[
                    ((starts - offsets[rows]) % STRIDE == 0) & (counts >= min_hits)
                ]

        starts = np.unique(np.concatenate(list(starts_by_size.values())))
        size_mask = np.zeros((len(self.sizes), len(starts)), bool)
        for size_idx, size_starts in starts_by_size.items():
            size_mask[size_idx, np.searchsorted(starts, size_starts)] = True
        return starts, offsets[np.searchsorted(offsets, starts, "right")], size_mask

    def candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (row, item, min start, max start) for texts and items whose signatures collide."""
        candidate_buckets = set()
        for chunk_start in range(0, len(data), SIEVED_BYTES_AT_ONCE):
            for starts, items, _ in self._collisions(
                data, *self.sieve(data, offsets, chunk_start)
            ):
                rows = np.searchsorted(offsets, starts, "right") - 1
                buckets = (starts - offsets[rows]) // self.sizes[
                    self.size_of_item[items]
                ]
                unique_indices = np.unique(starts << 24 | items, return_index=True)[1]
                candidate_buckets.update(
                    zip(
                        *(
                            array[unique_indices].tolist()
                            for array in (rows, items, buckets)
                        )
                    )
                )
        # Nearby window starts share a bucket, whose byte range is padded on both sides.
        for row, item_idx, bucket in candidate_buckets:
            size = int(self.sizes[self.size_of_item[item_idx]])
            yield row, item_idx, bucket * size - size // 2, (
                bucket + 1
            ) * size + size // 2


def _part_count(item: bytes) -> int:
    return math.ceil(len(item) / MAX_PART_BYTES)


def _passes_ngram_filter(item: bytes, substring: bytes, max_edits: int) -> bool:
    """Check whether ``substring`` has enough of the item's 8-grams to match within ``max_edits``."""
    item_grams, substring_grams = (
        sliding_uint64(np.frombuffer(raw, "u1"))[:-7] for raw in (item, substring)
    )
    return np.isin(item_grams, substring_grams, invert=True).sum() <= 8 * max_edits


class ItemIndex:
    """Search index over normalised benchmark items of any length."""

    def __init__(
        self, items: list[bytes], max_edit_ratio: float, target_recall: float, seed: int
    ):
        self.items = items
        self.edit_share = max_edit_ratio
        self.short: dict[int, dict[bytes, list[int]]] = {}
        # Pigeonhole principle: if a copy is within the edit ratio, so is at least one of its parts.
        parts, self.origins = [], []
        for item_idx, item in enumerate(items):
            if len(item) < MIN_FUZZY_MATCH_BYTES:
                self.short.setdefault(len(item), {}).setdefault(item, []).append(
                    item_idx
                )
                continue
            split_points = np.linspace(
                0, len(item), _part_count(item) + 1, dtype=int
            ).tolist()
            parts += [item[start:end] for start, end in pairwise(split_points)]
            self.origins += [(item_idx, start) for start in split_points[:-1]]
        self.windows = (
            WindowIndex(parts, max_edit_ratio, target_recall, seed) if parts else None
        )

    def _short_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (row, item index) for each exact, whole-word match of a short item."""
        is_word_start = np.append(True, data == 32)
        is_word_end = np.append(data == 32, True)
        is_word_start[offsets] = is_word_end[offsets] = True
        for chunk_start in range(0, len(data), SIEVED_BYTES_AT_ONCE):
            word_starts = np.flatnonzero(
                is_word_start[chunk_start : chunk_start + SIEVED_BYTES_AT_ONCE]
            )
            chunk = data[
                chunk_start : chunk_start + SIEVED_BYTES_AT_ONCE + MIN_FUZZY_MATCH_BYTES
            ]
            for length, items in self.short.items():
                starts = word_starts[
                    : np.searchsorted(word_starts, len(chunk) - length, "right")
                ]
                starts = starts[is_word_end[chunk_start + length :][starts]]
                item_bytes = np.frombuffer(b"".join(items), np.uint8)
                item_hashes = _ngram_hashes(
                    item_bytes, length, slice(0, len(item_bytes), length)
                )
                is_candidate = pc.is_in(
                    _ngram_hashes(chunk, length, starts), pa.array(item_hashes)
                )
                for start in (
                    chunk_start + starts[is_candidate.to_numpy(zero_copy_only=False)]
                ):
                    row = int(np.searchsorted(offsets, start, "right")) - 1
                    candidate = data[
                        start : min(start + length, offsets[row + 1])
                    ].tobytes()
                    yield from (
                        (row, item_idx) for item_idx in items.get(candidate, ())
                    )

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the verified edit distance of each match, keyed by (row, item index)."""
        data, offsets = normalise(texts)
        matches = dict.fromkeys(
            self._short_matches(data, offsets) if self.short else (), 0
        )
        candidates = defaultdict(list)
        for row, part_idx, low, high in (
            self.windows.candidates(data, offsets) if self.windows else ()
        ):
            item, part_offset = self.origins[part_idx]
            candidates[row, item].append((low - part_offset, high - part_offset))

        for (row, item_idx), start_ranges in candidates.items():
            item, text = self.items[item_idx], data[offsets[row] : offsets[row + 1]]
            max_edits, spans = int(len(item) * self.edit_share + 1e-9), []
            for low, high in sorted(start_ranges):
                if not spans or low - max_edits > spans[-1][1]:
                    spans.append([max(0, low - max_edits), 0])
                spans[-1][1] = max(spans[-1][1], high + len(item) + max_edits)
            for substring in (text[start:end].tobytes() for start, end in spans):
                if item in substring or _passes_ngram_filter(
                    item, substring, max_edits
                ):
                    if (edits := min_edit_distance(item, substring)) <= max_edits:
                        matches[row, item_idx] = max_edits = edits
        return matches


class _IndexShard(NamedTuple):
    """IDs and index for one shard of benchmark items, excluding those empty after normalisation."""

    item_ids: list[int | None]
    index: ItemIndex

    @property
    def recall(self) -> float:
        return self.index.windows.recall if self.index.windows else 1.0


def _build_index_shard(items: pa.Table, index_params: tuple) -> _IndexShard:
    items = items.sort_by([(name, "ascending") for name in ("item_id", "text")])
    data, offsets = normalise(items["text"].combine_chunks())
    texts = [data[start:end].tobytes().rstrip() for start, end in pairwise(offsets)]
    item_ids = [
        item_id for item_id, text in zip(items["item_id"].to_pylist(), texts) if text
    ]
    return _IndexShard(item_ids, ItemIndex(list(filter(None, texts)), *index_params))


def _write_index_shards(
    items_df: DataFrame, num_shards: int, index_params: tuple
) -> dict[str, float]:
    """Build index shards on the executors, write them to shared storage and return recall by path.

    Each task attempt writes to a unique path, so output from a failed attempt is never read.
    """
    spark = items_df.sparkSession
    index_dir = qualify_path(spark, new_scratch_path(spark, "indexes"))
    write_marker(spark, f"{index_dir}/_STARTED")

    def write_shard(shard_items: pa.Table) -> pa.Table:
        shard = _build_index_shard(shard_items, index_params)
        path = f"{index_dir}/{uuid.uuid4().hex}"
        file_system, location = resolve_task_file_system(path)
        with file_system.open_output_stream(location) as file:
            file.write(cloudpickle.dumps(shard))
        return pa.table({"path": [path], "recall": [shard.recall]})

    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)).cast("int")
    sharded_df = items_df.withColumn("share", shard_id).repartitionById(
        num_shards, "share"
    )
    return dict(
        sharded_df.groupBy("share")
        .applyInArrow(write_shard, "path string, recall double")
        .collect()
    )


def _load_index_shard(path: str) -> _IndexShard:
    file_system, location = resolve_task_file_system(path)
    with file_system.open_input_file(location) as file:
        return cloudpickle.loads(file.read())


def _find_leaks(texts: pa.Array, shards: Iterable[_IndexShard]) -> pa.Array:
    """Return the matching item IDs for each text, each with its minimum edit distance."""
    min_edits = [{} for _ in range(len(texts))]
    for item_ids, index in shards:
        for batch_slice in iter_text_batches(texts, SIEVED_BYTES_AT_ONCE):
            for (row, item_idx), edits in index.search(texts[batch_slice]).items():
                row_edits, item_id = (
                    min_edits[batch_slice.start + row],
                    item_ids[item_idx],
                )
                row_edits[item_id] = min(edits, row_edits.get(item_id, edits))
    return pa.array([list(row_edits.items()) for row_edits in min_edits], LEAKS_TYPE)


def mark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    target_recall: float = TARGET_RECALL,
    text_column: str = "text",
    seed: int = 42,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``edits`` of each benchmark item matched.

    Matching ignores case, ASCII punctuation and spacing. A document matches an item if the edit
    distance from one of its substrings is at most ``max_edit_ratio`` times the item's byte length.
    Every match is verified, and exact copies are always found. ``target_recall`` applies to copies
    with the maximum number of edits at random positions; a warning is logged if it cannot be
    reached. Items must match in full, regardless of length. Items under 24 bytes must match exactly
    and on word boundaries. Very long texts are searched in full, in 1 MB chunks.

    Documents are scanned once, without a shuffle. For up to 2,000 items of typical length, the index
    is shipped in the task closure. Larger benchmarks are indexed on the executors in shards of about
    that size, and each batch of texts is searched against the shards sequentially.

    Null or empty texts never match, nor do items that are null or contain no words. Null document
    and item IDs are treated like any other value. Items are deduplicated, while duplicate documents
    are each marked. An empty benchmark produces no leaks, and empty ``documents`` produce an empty
    DataFrame. Other document columns are preserved; an existing ``leaks`` column is overwritten.
    """
    index_params = max_edit_ratio, target_recall, seed
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.where(F.col("text") != "").distinct()
    num_parts = (
        items_df.agg(F.sum(F.ceil(F.octet_length("text") / MAX_PART_BYTES))).first()[0]
        or 0
    )
    if num_parts <= PARTS_PER_SHARE:
        local_shards, recall_by_path = [
            _build_index_shard(items_df.toArrow(), index_params)
        ], {}
    else:
        local_shards, recall_by_path = [], _write_index_shards(
            items_df, math.ceil(num_parts / PARTS_PER_SHARE), index_params
        )
    recall = min(
        [shard.recall for shard in local_shards] + list(recall_by_path.values())
    )
    level = logging.WARNING if recall < target_recall else logging.INFO
    log.log(level, "Recall of fully edited items: %.3f.", recall)

    @F.arrow_udf(from_arrow_type(LEAKS_TYPE))
    def search(texts: pa.Array) -> pa.Array:
        return _find_leaks(
            texts, local_shards or map(_load_index_shard, recall_by_path)
        )

    return documents.withColumn(
        "leaks", F.sort_array(search(F.make_valid_utf8(text_column)))
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return mark_leaks(documents, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        "leaks",
    )
