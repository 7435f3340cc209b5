"""Train one classification tree on binned features, as repeated by each random forest task."""

import math

import numpy as np

# Each row adds ROW_UNIT plus its sample count to a histogram, so one exact sum packs both the
# number of distinct rows and the number of samples.
ROW_BITS = 26
ROW_UNIT = 2**ROW_BITS

# Smaller impurity decreases are treated as rounding error.
MIN_GAIN = 1e-12

# Rows that have reached a leaf stay in the working arrays until they exceed this fraction.
MOST_IDLE_SHARE = 0.2


def bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return thresholds for roughly equal-frequency bins, at midpoints between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    cuts = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        # Cap the counts so that a frequent value, such as zero rainfall, does not use several bins.
        cum_counts = np.minimum(counts, math.ceil(len(values) / max_bins)).cumsum()
        target_counts = np.arange(1, max_bins) * cum_counts[-1] / max_bins
        cuts = np.unique(np.searchsorted(cum_counts, target_counts).clip(max=cuts[-1]))
    midpoints = distinct[cuts] / 2 + distinct[cuts + 1] / 2
    return np.where(midpoints < distinct[cuts + 1], midpoints, distinct[cuts])


def _impurity(safe: np.ndarray, slides: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of two class weights, multiplied by their total."""
    return 2 * safe * slides / np.maximum(safe + slides, np.finfo(float).tiny)


def grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    class_weights: np.ndarray,
    min_leaf_rows: int,
    max_depth: int,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Grow a tree breadth-first on a sample of rows and return its nodes in level order.

    ``sample_counts`` is the number of times each row was drawn. ``bins`` has one row per training
    row, and ``edges`` has one row per feature with the upper edge of each bin. All nodes of a level
    are split together. Each takes the best split, among sqrt(num_features) random features, that
    leaves at least ``min_leaf_rows`` distinct rows on both sides.
    """
    (num_features, num_bins), flat_bins = edges.shape, bins.ravel()
    rows = np.flatnonzero(sample_counts > 0)
    row_offsets, packed_counts = rows * num_features, sample_counts.take(rows) + float(
        ROW_UNIT
    )
    # A row's histogram slot is 2 * (its node's index among the active nodes) + its label. An extra
    # pair of slots collects the rows that have reached a leaf.
    slots = labels.take(rows).astype(np.intp)
    totals = np.bincount(slots, packed_counts, 2).astype(np.int64)[:, None]
    min_rows = max(min_leaf_rows, 1)

    def unpack_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        safe, slides = sums & (ROW_UNIT - 1)
        return (
            (sums[0] + sums[1]) >> ROW_BITS,
            safe * class_weights[0],
            slides * class_weights[1],
        )

    def get_histogram_indices(features: np.ndarray) -> np.ndarray:
        """Combine each row's slot and its bin for its node's feature into one flat index."""
        indices = np.append(features, 0).repeat(2).take(slots, mode="wrap")
        indices += row_offsets
        return np.add(slot_offsets, flat_bins.take(indices, mode="wrap"), out=indices)

    levels, next_id = [], 0
    while num_nodes := totals.shape[1]:
        counts, safe, slides = unpack_sums(totals)
        cover = safe + slides
        ids = np.arange(next_id, next_id + num_nodes)
        level = {"node": ids, "left": ids.copy(), "right": ids.copy(), "cover": cover}
        level |= {"share": slides / cover, "depth": np.full(num_nodes, len(levels))}
        level |= {
            name: np.zeros(num_nodes) for name in ("feature", "threshold", "gain")
        }
        is_splittable = (counts >= 2 * min_leaf_rows) & (safe > 0) & (slides > 0)
        active = np.flatnonzero(is_splittable & (len(levels) < max_depth))
        levels.append(level)
        next_id += num_nodes
        if not len(active):
            break

        active_idx = np.arange(len(active))
        leaf_slot = 2 * len(active)
        if len(levels) > 1:
            # Route rows from the previous level to their new slots via a (slot, bin) lookup table.
            node_slots = np.full(num_nodes + 2, leaf_slot)
            node_slots[active] = 2 * active_idx
            child_slots = node_slots.take(left_children[:, None, None] + [[0, 1]]) + [
                [0],
                [1],
            ]
            lengths = np.stack(
                [split_bins + 1, num_bins - 1 - split_bins], axis=1
            ).repeat(2, axis=0)
            slot_lookup = np.append(
                child_slots.ravel().repeat(lengths.ravel()), [leaf_slot] * 2 * num_bins
            )
            slots = slot_lookup.take(get_histogram_indices(features), mode="wrap")
            if counts[active].sum() < (1 - MOST_IDLE_SHARE) * len(slots):
                active_rows = np.flatnonzero(slots < leaf_slot)
                row_offsets, packed_counts, slots = (
                    x.take(active_rows) for x in (row_offsets, packed_counts, slots)
                )
        slot_offsets = slots * num_bins

        candidates = rng.random((num_features, len(active))).argsort(axis=0)[
            : math.isqrt(num_features)
        ]
        sums = np.empty((2, len(active), len(candidates), num_bins), np.int64)
        for i, ids in enumerate(candidates):
            histogram = np.bincount(
                get_histogram_indices(ids), packed_counts, (leaf_slot + 2) * num_bins
            )
            sums[:, :, i] = histogram.reshape(-1, 2, num_bins)[:-1].swapaxes(0, 1)
        sums = sums.reshape(2, -1)

        # Most nodes have fewer rows than bins, so only evaluate splits after non-empty bins.
        # The bins form one segment per node and candidate feature, each summing to its node's total.
        nonempty = np.flatnonzero(np.logical_or(*sums))
        bounds = np.searchsorted(nonempty, np.arange(0, sums.shape[1] + 1, num_bins))
        segment_totals, left_sums = totals[:, active].repeat(
            len(candidates), axis=1
        ), sums.take(nonempty, axis=1)
        left_sums[:, bounds[1:-1]] -= segment_totals[:, :-1]
        left_sums.cumsum(axis=1, out=left_sums)
        right_sums = segment_totals.repeat(np.diff(bounds), axis=1)
        right_sums -= left_sums
        (left_rows, *left_weights), (right_rows, *right_weights) = unpack_sums(
            left_sums
        ), unpack_sums(right_sums)
        split_impurity = _impurity(*left_weights) + _impurity(*right_weights)
        np.putmask(split_impurity, np.minimum(left_rows, right_rows) < min_rows, np.inf)
        bounds = bounds[:: len(candidates)]
        min_impurity = np.minimum.reduceat(split_impurity, bounds[:-1])
        min_indices = np.flatnonzero(
            split_impurity == min_impurity.repeat(np.diff(bounds))
        )
        best = min_indices[np.searchsorted(min_indices, bounds[:-1])]
        gains = (_impurity(safe, slides)[active] - min_impurity) / cover[active]
        segments, split_bins = np.divmod(nonempty[best], num_bins)
        features = candidates[segments % len(candidates), active_idx]

        split_nodes = np.flatnonzero(gains > MIN_GAIN)
        left_children = np.full(len(active), 2 * len(split_nodes))
        left_children[split_nodes] = 2 * np.arange(len(split_nodes))
        for name, values in (
            ("feature", features),
            ("threshold", edges[features, split_bins]),
            ("gain", gains),
            ("left", next_id + left_children),
            ("right", next_id + left_children + 1),
        ):
            level[name][active[split_nodes]] = values[split_nodes]
        child_totals = [side[:, best[split_nodes]] for side in (left_sums, right_sums)]
        totals = np.stack(child_totals, axis=2).reshape(2, -1)
    return {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }
