"""Repair conversations with the minimum-cost edits that make their roles conform to a grammar.

Each message is kept (K), reassigned to another role (R) or deleted (D), and empty messages may be
inserted (I). The sequence of edit codes is the edit script, stored in the ``audit`` column. Cost
ties are broken by the lexicographically smallest script, so the result depends only on the input.

A repair is a path through a lattice of (messages consumed, next expected role) nodes. Dynamic
programming computes each node's cost-to-go, and arcs consistent with those costs are optimal.
Prefix doubling then ranks nodes by their smallest script of 1, 2, 4, ... edits over optimal arcs.
Each node points to the end of that script, so a round ranks pairs of the previous round's ranks and
doubles the jump pointers. The final ranks select the best start node, and its path is reconstructed
by traversing the rounds in reverse.

The search reads one byte per message; the text stays in the JVM. A conversation too large for one
row is split into parts. Each part gets a cost and a rank for every pair of entry and exit states,
and these small summaries determine the states at the part boundaries.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarpline.llm.buffers import concat_ranges, iter_text_batches, get_text_buffers
from scarpline.operators.ordering import add_row_numbers
from scarpline.operators.skew import skew_join
from scarpline.sources.folders import ensure_checkpoint_dir

# Maximum messages and bytes per part. Only a single-message part may exceed the byte limit.
PART_MESSAGES, PART_BYTES = 4096, 32 << 20
MESSAGES_AT_ONCE = 1 << 15

# Defect codes are ordered so that an original row sorts before its identical duplicate.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
DEFECT_FLAGS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
COUNT_COLUMNS = ("gaps", *DEFECT_FLAGS, "illegal", "cost")

# Edit operations in lexicographic order, starting with the step that terminates a conversation.
EDIT_OPS = ("", "D", "I", "K", "R")
CLOSE, DELETE, INSERT, KEEP, REROLE = range(len(EDIT_OPS))

# Messages are encoded as 1 + 4 * role + defect. Code 0 follows a conversation's last message.
END_CODE = 0

# End-of-conversation sentinel for a grammar's role lists.
END = ""

_UNRANKED = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Grammar:
    """Valid opening roles, allowed role transitions (``follow``) and edit costs.

    Roles are identified by their first letter. Only ``assignable`` roles can be assigned to a
    message or inserted. ``truncated_cost`` is added for each truncated message that is retained.
    """

    openers: Sequence[str]
    follow: Mapping[str, Sequence[str]]
    assignable: Sequence[str]
    rerole_cost: int = 2
    insert_cost: int = 2
    delete_cost: int = 3
    truncated_cost: int = 1

    def __post_init__(self):
        if (
            len({role[:1] for role in self.states}) < len(self.states)
            or len(self.states) > 16
        ):
            raise ValueError(
                "A grammar has at most 15 roles, each with an initial of its own."
            )
        if END not in self.openers:
            raise ValueError(
                "A grammar must allow the empty conversation, as the last resort."
            )
        if self.insert_cost <= 0:
            raise ValueError("An insertion must cost something.")

    @property
    def states(self) -> list[str]:
        """The automaton states: one per expected role, followed by ``END``."""
        return [*self.follow, END]

    def arcs(self) -> np.ndarray:
        """Return transition costs indexed by message code, edit, source state and target state."""
        num_states = len(self.states)
        arcs = np.full(
            (1 + 4 * num_states, len(EDIT_OPS), num_states, num_states), np.inf
        )
        arcs[END_CODE, CLOSE, -1, -1] = 0
        arcs[1:, DELETE, range(num_states), range(num_states)] = self.delete_cost
        by_role_and_defect = arcs[1:].reshape(
            num_states, 4, len(EDIT_OPS), num_states, num_states
        )
        for state, (role, next_roles) in enumerate(self.follow.items()):
            penalties = ((SOUND, 0), (TRUNCATED, self.truncated_cost))
            for target, (defect, penalty) in product(
                map(self.states.index, next_roles), penalties
            ):
                by_role_and_defect[state + 1, defect, KEEP, state, target] = penalty
                if role in self.assignable:
                    by_role_and_defect[:, defect, REROLE, state, target] = (
                        self.rerole_cost + penalty
                    )
                    arcs[:, INSERT, state, target] = self.insert_cost
        return arcs


# An optional system message followed by alternating user and assistant turns, or no messages.
CHAT_GRAMMAR = Grammar(
    openers=("system", "user", END),
    follow={"system": ("user",), "user": ("assistant",), "assistant": ("user", END)},
    assignable=("user", "assistant"),
)


# Shortest-path search, vectorised over batches of code sequences


class _Round(NamedTuple):
    """One prefix-doubling round, indexed by position and state. Holds the rank, end position and
    bitmask of possible end states of each node's smallest edit script of a given length.
    """

    ranks: np.ndarray
    targets: np.ndarray
    endings: np.ndarray

    def ranks_after(self, nodes: tuple | slice) -> np.ndarray:
        """Return the ranks of the jump targets of ``nodes``, by state."""
        is_reachable = (
            self.endings[nodes][..., None] >> np.arange(self.ranks.shape[1]) & 1
        )
        return np.where(is_reachable, self.ranks[self.targets[nodes]], _UNRANKED)

    def doubled(self) -> "_Round":
        """Return the round for twice the length, keeping all suffixes tied for the lowest rank."""
        suffix_ranks = self.ranks_after(slice(None))
        min_ranks = suffix_ranks.min(axis=2)
        end_masks = np.where(
            suffix_ranks == min_ranks[..., None], self.endings[self.targets], 0
        )
        pairs = self.ranks.astype(np.int64) << 32 | min_ranks
        ranks = np.unique(pairs.ravel(), return_inverse=True)[1].astype(np.int32)
        targets = self.targets[self.targets, suffix_ranks.argmin(axis=2)]
        return _Round(
            ranks.reshape(pairs.shape), targets, np.bitwise_or.reduce(end_masks, axis=2)
        )


class Lattice:
    """Search lattice for a batch of code sequences, each required to end in its ``exits`` state."""

    def __init__(self, sequences: pa.Array, exits: np.ndarray, arcs: np.ndarray):
        flat_codes, offsets = get_text_buffers(sequences)
        lengths = np.diff(offsets)
        # Each sequence gets an extra sink position, reached once all its codes are consumed.
        self.firsts = offsets[:-1] + np.arange(len(sequences))
        self.sinks = self.firsts + lengths
        self.exits = exits
        codes = np.zeros(len(flat_codes) + len(sequences), np.intp)
        codes[concat_ranges(self.firsts, lengths)] = flat_codes
        self.is_sink = np.zeros(len(codes), bool)
        self.is_sink[self.sinks] = True

        self.costs = self._least_costs(codes, lengths, arcs)
        self.rounds = [self._least_edits(codes, arcs)]
        while not self.is_sink[self.rounds[-1].targets[np.isfinite(self.costs)]].all():
            self.rounds.append(self.rounds[-1].doubled())
        self.ranks = self.rounds[-1].ranks

    def _least_costs(
        self, codes: np.ndarray, lengths: np.ndarray, arcs: np.ndarray
    ) -> np.ndarray:
        """Compute each node's cost to its sink. A step is any insertions, then one message."""
        num_states = arcs.shape[-1]
        steps = np.delete(arcs, INSERT, axis=1).min(axis=1)
        for _ in range(num_states):
            steps = np.minimum(
                steps, (arcs[:, INSERT, :, :, None] + steps[:, None]).min(axis=2)
            )
        costs = np.full((len(codes), num_states), np.inf)
        costs[self.sinks, self.exits] = 0
        positions = self.sinks
        for depth in range(lengths.max()):
            positions = positions[lengths > depth] - 1
            lengths = lengths[lengths > depth]
            costs[positions] = (
                steps[codes[positions]] + costs[positions + 1, None]
            ).min(axis=2)
        return costs

    def _least_edits(self, codes: np.ndarray, arcs: np.ndarray) -> _Round:
        """Build the first round from each node's smallest optimal edit. Sinks are self-loops."""
        shape = self.costs.shape
        bits = 1 << np.arange(self.costs.shape[1], dtype=np.int32)
        ranks = np.zeros(shape, np.int32)
        end_masks = np.broadcast_to(bits, shape).copy()
        is_active = np.isfinite(self.costs) & ~self.is_sink[:, None]
        for edit in reversed(range(len(EDIT_OPS))):
            cost_to_go = (
                self.costs if edit == INSERT else np.roll(self.costs, -1, axis=0)
            )
            reachable = (
                arcs[codes, edit] + cost_to_go[:, None] == self.costs[..., None]
            ) @ bits
            is_optimal = is_active & (reachable > 0)
            ranks[is_optimal], end_masks[is_optimal] = edit, reachable[is_optimal]
        positions = np.arange(len(codes), dtype=np.int32)[:, None]
        return _Round(ranks, positions + (is_active & (ranks != INSERT)), end_masks)

    def best_entries(self, allowed: np.ndarray) -> np.ndarray:
        """Return each sequence's cheapest ``allowed`` entry state, breaking ties by lowest rank."""
        costs = np.where(allowed, self.costs[self.firsts], np.inf)
        is_cheapest = costs == costs.min(axis=1, keepdims=True)
        return np.where(is_cheapest, self.ranks[self.firsts], _UNRANKED).argmin(axis=1)

    def least_paths(self, entries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sequence, message, expected state and edit of each optimal step, in order."""
        positions, states, goals = self.firsts, entries, self.exits
        for level in reversed(self.rounds[:-1]):
            midpoints = level.targets[positions, states]
            ranks = level.ranks_after((positions, states))
            reaches_goal = level.endings[midpoints] >> goals[:, None] & 1
            mid_states = np.where(reaches_goal, ranks, _UNRANKED).argmin(axis=1)
            segments = np.array(
                [[positions, midpoints], [states, mid_states], [mid_states, goals]]
            )
            segments = segments.transpose(0, 2, 1).reshape(3, -1)
            positions, states, goals = segments[:, ~self.is_sink[segments[0]]]
        edits = self.rounds[0].ranks[positions, states]
        positions, states, edits = (
            arr[edits != CLOSE] for arr in (positions, states, edits)
        )
        seq_ids = np.searchsorted(self.sinks, positions)
        return seq_ids, positions - self.firsts[seq_ids], states, edits


def _min_cost_repair(grammar: Grammar) -> Column:
    """Return the ``cost`` and ``steps`` of the best repair of ``codes`` from ``entry`` to ``exit``.

    A null entry allows any opening role, and a null exit requires the conversation to end.
    """
    arcs, states = grammar.arcs(), grammar.states
    is_opener = np.isin(states, grammar.openers)

    @F.arrow_udf(
        "cost long, steps array<struct<edit: string, message: int, role: string>>"
    )
    def find_repairs(codes: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        entries = entries.fill_null(-1).to_numpy()[:, None]
        allowed = np.where(entries < 0, is_opener, entries == np.arange(len(states)))
        exits = exits.fill_null(len(states) - 1).to_numpy()
        results = []
        for batch in iter_text_batches(codes, MESSAGES_AT_ONCE):
            lattice = Lattice(codes[batch], exits[batch], arcs)
            best_entries = lattice.best_entries(allowed[batch])
            seq_ids, message_indices, expected_states, edits = lattice.least_paths(
                best_entries
            )
            edit_ops = pa.array(EDIT_OPS).take(edits)
            roles = pa.array(states).take(expected_states)
            fields = edit_ops, message_indices.astype(np.int32), roles
            steps = pa.StructArray.from_arrays(fields, ["edit", "message", "role"])
            steps = pa.ListArray.from_arrays(
                np.searchsorted(seq_ids, range(len(best_entries) + 1)), steps
            )
            costs = lattice.costs[lattice.firsts, best_entries].astype(np.int64)
            results.append(
                pa.StructArray.from_arrays([costs, steps], ["cost", "steps"])
            )
        return pa.concat_arrays(results)

    return find_repairs("codes", "entry", "exit")


# Grouping messages into parts


def _group_messages(
    messages_df: DataFrame, is_repeat: Column, grammar: Grammar
) -> DataFrame:
    """Group by conversation ``key`` and ``part``, collecting sorted ``messages`` and ``codes``."""
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    defect = (
        F.when(last_char == "", BLANK)
        .when(is_repeat, DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    role_initials = F.lit([role[0] for role in grammar.follow])

    def encode_message(message: Column) -> Column:
        role_index = F.array_position(role_initials, F.left(message["role"], F.lit(1)))
        return F.char(1 + 4 * role_index + message["fault"])

    sorted_messages = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "fault"))
    )
    return (
        messages_df.withColumn("fault", defect)
        .groupBy("key", "part")
        .agg(sorted_messages.alias("messages"))
        .withColumn("codes", F.array_join(F.transform("messages", encode_message), ""))
    )


def _append_end_code(codes: str) -> Column:
    return F.concat(codes, F.lit(chr(END_CODE)))


def _group_whole_conversations(messages_df: DataFrame, grammar: Grammar) -> DataFrame:
    """Group each conversation into a single part, using one shuffle."""
    dedup_window = Window.partitionBy("key", "role", "text").orderBy("turn")
    partitioned_df = messages_df.repartition("key").withColumn(
        "part", F.lit(0).cast("long")
    )
    return _group_messages(
        partitioned_df, F.row_number().over(dedup_window) > 1, grammar
    ).withColumns(
        {
            "codes": _append_end_code("codes"),
            "entry": F.lit(None).cast("long"),
            "exit": F.lit(None).cast("long"),
            "before": F.lit(None).cast("struct<turn: long, role: string>"),
            "is_whole": F.lit(True),
        }
    )


def _split_conversations(messages_df: DataFrame, grammar: Grammar) -> DataFrame:
    """Split conversations into parts of ``per_part`` messages with optimal entry and exit states.

    ``before`` is the last message of the previous part. No stage collects all of a conversation's
    messages; only one summary row of costs and ranks per part is grouped by conversation.
    """
    arcs = grammar.arcs()
    num_states = len(grammar.states)
    openers = list(map(grammar.states.index, grammar.openers))

    @F.arrow_udf("array<double>")
    def score_part_paths(codes: pa.Array) -> pa.Array:
        """Return the costs, then the ranks, of each part's best paths by exit and entry state."""
        lattices = (
            Lattice(pa.repeat(seq, num_states), np.arange(num_states), arcs)
            for seq in codes
        )
        scores = [
            np.ravel([lat.costs[lat.firsts], lat.ranks[lat.firsts]]) for lat in lattices
        ]
        return pa.array(scores, pa.list_(pa.float64()))

    def resolve_boundary_states(parts: pa.Table) -> pa.Table:
        # A part's edit scripts are prefix-free, so the first differing part determines the order.
        parts = parts.sort_by("part")
        scores = np.stack(parts["crossings"].to_numpy()).reshape(
            -1, 2, num_states, num_states
        )
        costs, ranks = np.append(np.full(num_states - 1, np.inf), 0), np.zeros(
            num_states
        )
        best_exits = []
        for part_costs, part_ranks in scores[::-1]:
            totals = part_costs + costs[:, None]
            rank_keys = part_ranks * num_states + ranks[:, None]
            best_exits.append(np.lexsort([rank_keys, totals], axis=0)[0])
            costs = totals[best_exits[-1], range(num_states)]
            ranks = np.unique(
                rank_keys[best_exits[-1], range(num_states)], return_inverse=True
            )[1]
        states = [min(openers, key=lambda state: (costs[state], ranks[state]))]
        for exits in reversed(best_exits):
            states.append(int(exits[states[-1]]))
        boundaries = {
            "entry": states[:-1],
            "exit": states[1:],
            "number": range(len(parts)),
        }
        return pa.table(
            {name: parts[name] for name in ("key", "part", "before")} | boundaries
        )

    numbered_df = add_row_numbers(
        messages_df, ["key", "turn", "role", "text"], "position"
    )
    originals_df = numbered_df.groupBy("key", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("position"), F.lit(True).alias("is_original")
    )
    last_parts_df = numbered_df.groupBy("key").agg(
        F.expr("max(position div per_part)").alias("part")
    )
    flagged_df = numbered_df.join(
        originals_df.select("position", "is_original").hint("merge"), "position", "left"
    ).withColumn("part", F.expr("position div per_part"))
    parts_df = (
        _group_messages(flagged_df, F.isnull("is_original"), grammar)
        .join(
            last_parts_df.withColumn("is_last", F.lit(True)).hint("merge"),
            ["key", "part"],
            "left",
        )
        .withColumn(
            "codes",
            F.when(F.col("is_last"), _append_end_code("codes")).otherwise(
                F.col("codes")
            ),
        )
        .checkpoint()
    )

    last_message = F.element_at("messages", -1).dropFields("text", "fault")
    summaries_df = parts_df.select(
        "key",
        "part",
        last_message.alias("before"),
        score_part_paths("codes").alias("crossings"),
    ).checkpoint()
    summaries_df = summaries_df.withColumn(
        "before", F.lag("before").over(Window.partitionBy("key").orderBy("part"))
    )
    schema = summaries_df.drop("crossings").schema
    for name in ("entry", "exit", "number"):
        schema = schema.add(name, "long")
    boundaries_df = summaries_df.groupBy("key").applyInArrow(
        resolve_boundary_states, schema
    )
    return parts_df.join(boundaries_df.hint("merge"), ["key", "part"]).withColumns(
        {"part": F.col("number"), "is_whole": F.lit(False)}
    )


def _repair_parts(parts_df: DataFrame, grammar: Grammar) -> DataFrame:
    """Count the defects in each part and apply its minimum-cost repair."""
    legal_pairs = [
        src[0] + dst[0]
        for src, targets in grammar.follow.items()
        for dst in targets
        if dst
    ]

    def sum_adjacent_pairs(metric_fn) -> Column:
        def evaluate_pair(message: Column, index: Column) -> Column:
            previous = F.get("messages", index - 1).dropFields("text", "fault")
            return metric_fn(F.coalesce(previous, "before"), message).cast("long")

        values = F.array_compact(F.transform("messages", evaluate_pair))
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def count_missing_turns(prev: Column, curr: Column) -> Column:
        return F.when(curr["turn"] > prev["turn"], curr["turn"] - prev["turn"] - 1)

    def is_illegal_transition(prev: Column, curr: Column) -> Column:
        return ~F.concat(*(F.left(msg["role"], F.lit(1)) for msg in (prev, curr))).isin(
            legal_pairs
        )

    def count_defects(defect: int) -> Column:
        return F.size(F.filter("messages.fault", lambda x: x == defect)).cast("long")

    def apply_edit(step: Column) -> Column:
        message = F.when(
            step["edit"] != EDIT_OPS[INSERT], F.get("messages", step["message"])
        )
        role = F.when(step["edit"] == EDIT_OPS[KEEP], message["role"]).otherwise(
            step["role"]
        )
        text = F.coalesce(message["text"], F.lit(""))
        return F.struct(
            message["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    non_delete_steps = F.filter(
        "repair.steps", lambda step: step["edit"] != EDIT_OPS[DELETE]
    )
    return parts_df.withColumn("repair", _min_cost_repair(grammar)).select(
        "key.conv_id",
        "part",
        "is_whole",
        sum_adjacent_pairs(count_missing_turns).alias("gaps"),
        *(count_defects(defect).alias(name) for name, defect in DEFECT_FLAGS.items()),
        sum_adjacent_pairs(is_illegal_transition).alias("illegal"),
        "repair.cost",
        F.array_join("repair.steps.edit", "").alias("audit"),
        F.transform(non_delete_steps, apply_edit).alias("messages"),
    )


# Public API


def repair_conversations(
    messages_df: DataFrame, grammar: Grammar = CHAT_GRAMMAR
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` with the repaired ``messages`` (``turn``, ``role``, ``text``;
    inserted messages have a null turn), the edit script (``audit``), its ``cost`` and defect
    counts. ``gaps`` counts missing turn numbers, and ``illegal`` counts role transitions that the
    grammar forbids. Each defective message is counted under the first category that applies:
    ``blank``, ``duplicate`` (same role and text as an earlier message) or ``truncated`` (not ending
    in ``.``, ``!`` or ``?``). Blank and duplicate messages are always deleted.

    A conversation that exceeds the message or byte limit is returned as multiple rows, numbered by
    ``part`` and with ``is_whole`` false. Summing their counts and concatenating their edit scripts
    and messages gives exactly the single-row result.

    Messages are ordered by turn (nulls first), then role, then text. A null role or text is
    replaced with a single space. Rows with a null ``conv_id`` form one conversation, and repeated
    rows count as duplicates. Empty input produces empty output. All other columns are ignored,
    regardless of name.
    """
    ensure_checkpoint_dir(messages_df.sparkSession)
    # Wrap the ID in a struct to make the join key null-safe.
    messages_df = messages_df.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")),
    )
    max_messages_by_bytes = F.floor(PART_BYTES / (F.max(F.octet_length("text")) + 1))
    per_part = F.greatest(
        F.lit(1), F.least(F.lit(PART_MESSAGES), max_messages_by_bytes)
    )
    large_keys_df = (
        messages_df.groupBy("key")
        .agg(per_part.alias("per_part"), F.count("*").alias("size"))
        .filter(F.col("size") > F.col("per_part"))
        .drop("size")
        .checkpoint()
    )
    large_count = large_keys_df.count()
    if not large_count:
        return _repair_parts(_group_whole_conversations(messages_df, grammar), grammar)

    small_df = skew_join(messages_df, large_keys_df, ["key"], "left_anti", large_count)
    large_df = skew_join(messages_df, large_keys_df, ["key"], "inner", large_count)
    whole_df = _repair_parts(_group_whole_conversations(small_df, grammar), grammar)
    return whole_df.unionByName(
        _repair_parts(_split_conversations(large_df, grammar), grammar)
    )


def explode_repaired_messages(repaired_df: DataFrame) -> DataFrame:
    """Explode repaired conversations into one row per message, for storage or training.

    ``turn`` is renumbered consecutively from 0. ``given_turn`` is the original turn, or null for an
    inserted message. The offsets of a large conversation's parts are computed from their sizes
    alone, so its text is never collected in one place.
    """
    parts_df = repaired_df.select(
        F.struct("conv_id").alias("key"), "part", "is_whole", "messages"
    )
    whole_df = parts_df.filter(F.col("is_whole"))
    split_df = parts_df.filter(~F.col("is_whole"))
    running_total = F.sum("size").over(Window.partitionBy("key").orderBy("part"))
    sizes_df = split_df.select("key", "part", F.size("messages").alias("size"))
    offsets_df = sizes_df.select(
        "key", "part", (running_total - F.col("size")).alias("start")
    )
    return (
        whole_df.withColumn("start", F.lit(0).cast("long"))
        .unionByName(split_df.join(offsets_df.hint("merge"), ["key", "part"]))
        .select(
            "key.conv_id",
            "start",
            F.posexplode_outer("messages").alias("place", "message"),
        )
        .filter(F.isnotnull("place"))
        .select(
            "conv_id",
            (F.col("start") + F.col("place")).alias("turn"),
            "message.role",
            "message.text",
            F.col("message.turn").alias("given_turn"),
        )
    )


def summarise_repairs(repaired_df: DataFrame) -> DataFrame:
    """Return one row per repaired conversation with its counts, ``audit`` and ``repaired_sha256``.

    The digest covers the newline-joined ``role:text`` lines. SHA-256 cannot be parallelised, so the
    parts of a large conversation stream through a single task, which holds one part's text at a
    time.
    """
    lines = F.transform(
        "messages", lambda msg: F.concat(msg["role"], F.lit(":"), msg["text"])
    )
    texts_df = repaired_df.withColumn("text", F.array_join(lines, "\n").cast("binary"))
    digest = F.sha2("text", 256).alias("repaired_sha256")
    whole_df = texts_df.filter(F.col("is_whole")).select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"][0]):
            counts, edit_scripts = dict.fromkeys(COUNT_COLUMNS, 0), []
            hasher, separator = hashlib.sha256(), b""
            for part in conv_parts:
                counts = {
                    name: total + part[name][0].as_py()
                    for name, total in counts.items()
                }
                edit_scripts.append(part["audit"][0].as_py())
                if text := part["text"][0].as_py():
                    hasher.update(separator + text)
                    separator = b"\n"
            summary = counts | {
                "audit": "".join(edit_scripts),
                "repaired_sha256": hasher.hexdigest(),
            }
            columns = {name: [value] for name, value in summary.items()}
            yield pa.record_batch({"conv_id": pa.repeat(conv_id, 1), **columns})

    split_df = (
        texts_df.filter(~F.col("is_whole"))
        .select("conv_id", "part", *COUNT_COLUMNS, "audit", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return whole_df.unionByName(split_df.mapInArrow(aggregate_parts, whole_df.schema))
