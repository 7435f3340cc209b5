import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scarpline.llm import decontamination
from scarpline.llm.decontamination import (
    ItemIndex,
    min_edit_distance,
    mark_leaks,
    normalise,
)
from tests.compare import assert_same_rows

DOCUMENTS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def plain(text: str) -> bytes:
    return b" ".join(re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode()))


def reference_edit_distance(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``item`` to any substring, by dynamic programming."""
    text_bytes = np.frombuffer(text, np.uint8)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for item_byte in item:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (text_bytes != item_byte), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def random_text(seed: int, length: int) -> str:
    """Generate a text of random words with two to eight letters each."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("etaoinshrdlucm", k=rng.randint(2, 8)))
        for _ in range(length // 3)
    )
    return " ".join(words)[: length - 1] + "e"


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(8)
    for _ in range(300):
        item, text = (
            bytes(rng.choices(b"abc", k=rng.randint(1, max_len)))
            for max_len in (80, 120)
        )
        row = [0] * (len(text) + 1)
        for item_byte in item:
            prev_row, row = row, [row[0] + 1]
            for i, text_byte in enumerate(text):
                row.append(
                    min(
                        prev_row[i] + (text_byte != item_byte),
                        prev_row[i + 1] + 1,
                        row[i] + 1,
                    )
                )
        assert min_edit_distance(item, text) == min(row)


@pytest.mark.parametrize("edit_share", [0.0, 0.05, 0.1])
def test_meets_target_recall_at_max_edit_ratio(edit_share):
    rng = random.Random(9)
    items = [random_text(n, rng.randint(40, 500)) for n in range(100)]
    index = ItemIndex([item.encode() for item in items], edit_share, 0.95, seed=1)
    texts = []
    for n in range(400):
        mutated = list(items[n % 100])
        for pos in rng.sample(range(len(mutated)), int(len(mutated) * edit_share)):
            # A deletion next to a space could collapse two spaces, which would cost a second edit.
            is_inside_word = " " not in mutated[pos - 1 : pos + 2]
            mutated[pos] = rng.choice(
                ["", "q", mutated[pos] + "q"] if is_inside_word else "q"
            )
        prefix = random_text(n + 1000, n % 50 + 5)
        suffix = random_text(n + 500, n % 3 * 90 + 3)
        texts.append(f"{prefix} {''.join(mutated)} {suffix}")
    matches = index.search(pa.array(texts))
    assert all(row % 100 == item for row, item in matches)
    assert len(matches) >= (0.93 if edit_share else 1) * len(texts)


def test_matches_only_whole_items_of_any_length_with_exact_distance(monkeypatch):
    monkeypatch.setattr(decontamination, "SIEVED_BYTES_AT_ONCE", 3001)
    rng = random.Random(10)
    preamble = random_text(0, 520)
    items = [
        random_text(n, round(size))
        for n, size in enumerate(np.geomspace(5, 5000, 36), start=1)
    ]
    items += [f"{preamble} {random_text(n, 900)}" for n in (50, 51)]
    texts = []
    for item_idx, item in enumerate(items):
        mutated = list(item)
        for pos in rng.sample(
            range(len(item)), len(item) // 20 if len(item) >= 24 else 0
        ):
            mutated[pos] = rng.choice(["q", mutated[pos] + "q"])
        texts.append(
            f"{random_text(item_idx + 100, 60)}, {''.join(mutated).upper()}! {random_text(item_idx, 3)}"
        )
    texts += [
        preamble,
        f"{preamble} {random_text(52, 900)}",
        items[35][:4000],
        f"q{items[1]}",
    ]

    expected = {}
    for row, text in enumerate(map(plain, texts)):
        for item_idx, item in enumerate(map(plain, items)):
            if len(item) < 24:
                edits = 0 if b" %s " % item in b" %s " % text else len(item)
            else:
                edits = reference_edit_distance(item, text)
            if edits <= len(item) // 20:
                expected[row, item_idx] = edits
    matches = ItemIndex(list(map(plain, items)), 0.05, 0.95, seed=1).search(
        pa.array(texts)
    )
    assert set(expected) == {(item_idx, item_idx) for item_idx in range(len(items))}
    assert matches.items() <= expected.items() and len(matches) >= 0.9 * len(expected)


def test_prefilter_is_selective_with_many_short_items_and_memory_is_bounded_on_long_texts():
    rng = random.Random(11)
    items = [random_text(n, rng.randint(5, 500)).encode() for n in range(2000)]
    index = ItemIndex(items, 0.05, 0.95, seed=1)
    text = random_text(9999, 500_000)
    starts, *_ = index.windows.sieve(*normalise(pa.array([text])), 0)
    assert len(starts) < len(text) / 1000

    long_texts = pa.array([f"{text * 40} {items[7].decode()}"])
    tracemalloc.start()
    matches = index.search(long_texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches[0, 7] == 0 and peak_bytes < 8 * long_texts.nbytes


def test_contamination_report_matches_brute_force(spark, tiny_dir):
    documents = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = (
        pq.read_table(f"{tiny_dir}/benchmark.parquet")
        .sort_by("item_id")["text"]
        .to_pylist()
    )
    expected = []
    for text in map(plain, documents):
        leaks = []
        for item_id, item in enumerate(map(plain, items)):
            # Pigeonhole filter: there are more segments than edits, so a match leaves one intact.
            if any(item[pos : pos + 9] in text for pos in range(0, len(item) - 8, 9)):
                if (edits := min_edit_distance(item, text)) <= len(
                    item
                ) * decontamination.MAX_EDIT_RATIO:
                    leaks.append((item_id, edits))
        expected.append((bool(leaks), len(leaks), leaks))
    rows = sorted(decontamination.contamination_report(spark, tiny_dir).collect())
    assert [(row.contaminated, row.n_items, row.leaks) for row in rows] == expected
    assert any(row.contaminated for row in rows)


@pytest.mark.parametrize("parts_per_share", [3, decontamination.PARTS_PER_SHARE])
def test_edge_case_rows_with_one_or_many_shards(
    table, as_if_large, monkeypatch, parts_per_share
):
    monkeypatch.setattr(decontamination, "PARTS_PER_SHARE", parts_per_share)
    item = random_text(1, 100)
    null_id_item = random_text(2, 24)
    long_item = random_text(3, 1200)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (3, long_item),
        (4, None),
        (5, ""),
        (6, "the"),
    ]
    cases = [
        (1, item, [(1, 0)]),
        (1, item, [(1, 0)]),
        (1, "The? " + item[:50], [(6, 0)]),
        (2, item[50:], []),
        (None, item.upper().replace(" ", ",\n "), [(1, 0)]),
        (None, f"{null_id_item} {item[:40]}qq{item[40:]}", [(None, 0), (1, 2)]),
        (3, f"{item[:40]}{'q' * 30}{item[40:]}", []),
        (4, f"other {long_item[390:810]}", []),
        (
            4,
            f"{random_text(4, 1_200_000).replace('h', 'b')} {long_item[:600]}q{long_item[600:]}",
            [(3, 1)],
        ),
        (5, None, []),
        (6, "", []),
    ]
    documents_df = table([case[:2] for case in cases], DOCUMENTS)
    extra_columns = {
        "doc_key": F.lit("own"),
        "salt": F.lit("own"),
        "leaks": F.lit("old"),
    }
    rows = mark_leaks(
        documents_df.withColumns(extra_columns), table(items, ITEMS)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, list(map(tuple, row.leaks))) for row in rows], cases
    )
    assert {(row.doc_key, row.salt) for row in rows} == {("own", "own")}


def test_plan_has_one_scan_one_udf_and_no_shuffle(spark, tiny_dir, capsys):
    decontamination.contamination_report(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_sharded_index_finds_same_leaks_in_one_scan(
    spark, tiny_dir, monkeypatch, capsys
):
    expected = decontamination.contamination_report(spark, tiny_dir).collect()
    monkeypatch.setattr(decontamination, "PARTS_PER_SHARE", 30)
    report_df = decontamination.contamination_report(spark, tiny_dir)
    report_df.explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]
    assert sorted(report_df.collect()) == sorted(expected)


def test_handles_empty_tables(table):
    rows = [(1, random_text(1, 100))]
    assert mark_leaks(table([], DOCUMENTS), table(rows, ITEMS)).collect() == []
    assert mark_leaks(table(rows, DOCUMENTS), table([], ITEMS)).first().leaks == []
