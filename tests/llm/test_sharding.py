import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scarpline.llm.sharding import assign_shards, document_shards, write_document_shards
from tests.compare import physical_plan

RECORD_SCHEMA = "doc_id long, key long, size long"


def assert_balanced_and_contiguous(rows, num_shards: int, max_record_size: int) -> None:
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += max(row["size"] or 1, 1)
        slots[row.shard].append(row.slot)
    mean = sum(sizes.values()) / num_shards
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - mean) <= max(0.01 * mean, max_record_size)
        for shard in range(num_shards)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_hot_key_is_split_and_other_keys_stay_colocated(table):
    rng = random.Random(1)
    input_rows = [
        (n, 7 if n % 3 == 0 else rng.randrange(9000), rng.randint(1, 99))
        for n in range(30_000)
    ]
    records = table(input_rows, RECORD_SCHEMA).repartition(4)
    rows = assign_shards(records, 12, F.col("key"), F.col("size")).collect()
    assert_balanced_and_contiguous(rows, 12, 99)

    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in sorted_rows] == sorted(
        input_rows, key=lambda row: (row[1], row[0])
    )
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert shards_per_key.pop(7) >= 4
    assert set(shards_per_key.values()) == {1}


def test_handles_nulls_duplicates_extremes_and_column_name_collisions(table):
    input_rows = [
        (None, None, None),
        (1, 2**63 - 1, 0),
        (2, -(2**63), 5),
        (3, 0, 10**12),
    ]
    input_rows += [(4, 1, 3)] * 2
    records = table(input_rows, RECORD_SCHEMA).withColumns(
        {"range": F.lit("kept"), "slot": F.lit("gone")}
    )
    rows = assign_shards(records, 3, F.col("key"), F.col("size")).collect()
    assert Counter(row[:3] for row in rows) == Counter(input_rows)
    assert {row.range for row in rows} == {"kept"}
    assert_balanced_and_contiguous(rows, 3, 10**12)


def test_empty_input_returns_no_rows_and_zero_shards_raises(table):
    assert (
        assign_shards(
            table([], RECORD_SCHEMA), 3, F.col("key"), F.col("size")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(table([], RECORD_SCHEMA), 0, F.col("key"), F.col("size"))


def test_documents_are_sized_in_bytes_and_written_by_shard(spark, table, tmp_path):
    texts = [None, "", "größer", "x" * 200_000, "größer"]
    documents = table(list(enumerate(texts)), "doc_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    report = document_shards(spark, str(tmp_path))
    assert "Python" not in physical_plan(report)
    encoded = [(text or "").encode() for text in texts]
    assert sorted(row[:4] for row in report.collect()) == [
        (n, len(text) + 16, zlib.crc32(text), "bytes") for n, text in enumerate(encoded)
    ]
    written_rows = write_document_shards(
        spark, str(tmp_path), f"{tmp_path}/out", shards=2
    ).collect()
    assert [row.text for row in sorted(written_rows)] == texts


def test_sampled_shard_boundaries_match_full_sort_within_tolerance(table):
    rng, num_shards = random.Random(2), 7
    input_rows = [
        (n, rng.randrange(-500, 500) ** 3, rng.randint(1, 99)) for n in range(8000)
    ]
    total_size = sum(size for *_, size in input_rows)
    offset = 0
    midpoints = {}
    for doc_id, _, size in sorted(input_rows, key=lambda row: (row[1], row[0])):
        midpoints[doc_id], offset = offset + size / 2, offset + size
    tolerance = max(0.01 * total_size / num_shards, 99) / 2

    rows = assign_shards(
        table(input_rows, RECORD_SCHEMA), num_shards, F.col("key"), F.col("size")
    ).collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        bounds = (midpoints[row.doc_id] + delta for delta in (-tolerance, tolerance))
        assert row.shard in {bound * num_shards // total_size for bound in bounds}
