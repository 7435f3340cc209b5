"""Tests for conversation repair. All messages, valid or malformed, are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from scarpline.llm import conversations
from scarpline.llm.conversations import (
    END,
    Grammar,
    repair_conversations,
    summarise_repairs,
)
from tests.compare import assert_same_rows, physical_plan

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\v\f\r"

# Regexes over role initials, matching a complete conversation and any valid prefix of one.
CHAT_PATTERNS = r"(s?(ua)+)?", r"s?(ua)*u?"


def reference_repair(rows: list[tuple], patterns=CHAT_PATTERNS) -> tuple:
    """Return a conversation's repair summary, using uniform-cost search ordered by (cost, audit)."""
    rows = [
        (turn, *(" " if field is None else field for field in rest))
        for turn, *rest in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects = []
    for index, (_, role, text) in enumerate(rows):
        if not text.strip(WHITESPACE):
            defects.append("blank")
        elif (role, text) in [row[1:] for row in rows[:index]]:
            defects.append("duplicate")
        else:
            defects.append(
                None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
            )

    full_pattern, prefix_pattern = patterns
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, initials, lines = heapq.heappop(heap)
        # Valid transitions depend only on the last role, so the first visit to a state is optimal.
        if (pos, initials[-1:]) in visited or not re.fullmatch(
            prefix_pattern, initials
        ):
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(rows) and re.fullmatch(full_pattern, initials):
            break
        candidates = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", pos + 1, initials, lines))
            if defects[pos] in (None, "truncated"):
                penalty, (_, original_role, text) = bool(defects[pos]), rows[pos]
                candidates.append((penalty, "K", 1, original_role, text))
                candidates += [
                    (2 + penalty, "R", 1, role, text) for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, role, text in candidates:
            extended = initials + (role[:1] or "?"), (*lines, f"{role}:{text}")
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, pos + consumed, *extended)
            )

    turns = {row[0] for row in rows} - {None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_summaries(rows: list[tuple], patterns=CHAT_PATTERNS) -> list[tuple]:
    grouped = defaultdict(list)
    for conv_id, *rest in rows:
        grouped[conv_id].append(rest)
    return [
        (conv_id, *reference_repair(messages, patterns))
        for conv_id, messages in grouped.items()
    ]


def random_messages(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "admin", "", None]
    rows = []
    for conv_id in [None, *range(300)]:
        size = rng.randint(1, 9) if conv_id else 70
        for _ in range(size):
            texts = [
                f"Tale {rng.randrange(size)}{suffix}"
                for suffix in (".", "! \n", "?", "é", "")
            ]
            turn = rng.choice([None, *range(-1, size + 2)])
            rows.append(
                (conv_id, turn, rng.choice(roles), rng.choice(texts * 3 + [None, "\v"]))
            )
    return rows


@pytest.mark.parametrize("part_messages", [1, 3, conversations.PART_MESSAGES])
def test_repairs_match_reference_for_any_part_size(table, monkeypatch, part_messages):
    monkeypatch.setattr(conversations, "PART_MESSAGES", part_messages)
    monkeypatch.setattr(conversations, "MESSAGES_AT_ONCE", 200)
    rows = random_messages(part_messages)
    repaired_df = repair_conversations(table(rows, MESSAGE_SCHEMA))
    assert_same_rows(summarise_repairs(repaired_df), reference_summaries(rows))


@pytest.mark.parametrize("part_messages", [2, conversations.PART_MESSAGES])
def test_grammar_where_identical_edits_lead_to_different_roles(
    table, monkeypatch, part_messages
):
    monkeypatch.setattr(conversations, "PART_MESSAGES", part_messages)
    transitions = {
        "user": ("user", "tool"),
        "assistant": ("user", END),
        "tool": ("assistant",),
    }
    grammar = Grammar(("user", "assistant", END), transitions, ("user", "assistant"))
    rows = random_messages(5)
    summary_df = summarise_repairs(
        repair_conversations(table(rows, MESSAGE_SCHEMA), grammar)
    )
    expected = reference_summaries(rows, (r"a?(u+ta)*", r"a?(u+ta)*(u+t?)?"))
    assert_same_rows(
        summary_df.select("conv_id", "cost", "audit"),
        [(row[0], *row[6:8]) for row in expected],
    )


def test_repair_matches_hand_computed_example(table):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Is it far?"),
        (7, 1, "user", "Is it far?"),
        (7, 2, "assistant", ""),
        (7, 5, "user", "Is it?"),
        (7, 6, None, "No"),
    ]
    extra_columns = {
        name: F.lit("own") for name in ("key", "part", "fault", "audit", "a.b")
    }
    repaired_df = repair_conversations(
        table(rows, MESSAGE_SCHEMA).withColumns(extra_columns)
    )
    (row,) = repaired_df.collect()
    assert row[:-1] == (7, 0, True, 2, 1, 1, 1, 2, 11, "KKDDIKR")
    assert row.messages == [
        (0, "system", "Be brief."),
        (1, "user", "Is it far?"),
        (None, "assistant", ""),
        (5, "user", "Is it?"),
        (6, "assistant", "No"),
    ]


def test_small_conversations_need_one_shuffle(spark, tiny_dir):
    messages_df = spark.read.parquet(f"{tiny_dir}/conversations.parquet")
    assert (
        physical_plan(summarise_repairs(repair_conversations(messages_df))).count(
            ") Exchange"
        )
        == 1
    )


def test_splits_conversations_by_message_count_and_byte_size(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(conversations, "PART_BYTES", 3_000_000)
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    is_long = F.col("id") < 6
    text = F.concat(
        F.repeat(F.lit("a"), F.when(is_long, 10**6).otherwise(1)), "id", F.lit(".")
    )
    messages_df = spark.range(10_001).select(is_long.cast("long"), "id", role, text)
    repaired_df = repair_conversations(
        messages_df.toDF("conv_id", "turn", "role", "text")
    )
    parts = sorted(repaired_df.select("conv_id", "part", "audit", "is_whole").collect())
    assert not any(part.is_whole for part in parts)
    for conv_id, audit, max_part_size in ((0, "K" * 9995 + "I", 4096), (1, "K" * 6, 2)):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.part for part in conv_parts] == list(range(len(conv_parts)))
        assert "".join(part.audit for part in conv_parts) == audit
        assert max(len(part.audit) for part in conv_parts) == max_part_size


def test_handles_empty_input_and_rejects_invalid_grammars(table):
    assert (
        summarise_repairs(repair_conversations(table([], MESSAGE_SCHEMA))).collect()
        == []
    )
    with pytest.raises(ValueError, match="initial"):
        Grammar((END,), {"agent": (END,), "assistant": (END,)}, ())
    with pytest.raises(ValueError, match="empty conversation"):
        Grammar(("user",), {"user": (END,)}, ())


@pytest.mark.parametrize("part_messages", [3, conversations.PART_MESSAGES])
def test_repaired_messages_are_renumbered_across_parts(
    table, monkeypatch, part_messages
):
    monkeypatch.setattr(conversations, "PART_MESSAGES", part_messages)
    rows = random_messages(seed=7)
    lines = defaultdict(list)
    actual = conversations.explode_repaired_messages(
        repair_conversations(table(rows, MESSAGE_SCHEMA))
    ).collect()
    input_messages = {(conv_id, turn, text) for conv_id, turn, _, text in rows}
    for conv_id, turn, role, text, original_turn in sorted(
        actual, key=lambda row: row.turn
    ):
        assert turn == len(lines[conv_id])
        assert (conv_id, original_turn, text) in input_messages or (
            original_turn,
            text,
        ) == (None, "")
        lines[conv_id].append(f"{role}:{text}")
    for conv_id, *_, digest in reference_summaries(rows):
        assert hashlib.sha256("\n".join(lines[conv_id]).encode()).hexdigest() == digest
