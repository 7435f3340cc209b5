import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scarpline.llm import repeats
from scarpline.llm.buffers import get_text_buffers
from scarpline.llm.repeats import remove_repeats, repeat_removal_report
from tests.compare import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string"


def brute_force_deduplicate(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text after substring deduplication."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if ngram_counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


def make_overlapping_texts(min_length: int, seed: int) -> list[str]:
    """Build texts from substrings of a few sources, many just under or over ``min_length``."""
    rng = random.Random(seed)
    sources = [
        "".join(rng.choices(alphabet, k=6 * min_length))
        for alphabet in ("ab", "abcdefg é", "\0a")
    ]
    sources += ["a" * 6 * min_length, "abc" * 2 * min_length]

    def sample_fragment() -> str:
        start = rng.randrange(3 * min_length)
        length = rng.choice(
            [
                3,
                min_length - 1,
                min_length,
                min_length + 1,
                rng.randrange(3 * min_length),
            ]
        )
        source = rng.choice(sources)
        return source[start : start + length] + rng.randbytes(rng.randrange(9)).hex()

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(4))) for _ in range(60)
    ]


@pytest.mark.parametrize(
    ("least", "piece_phrases"), [(16, 1000), (33, 2), (200, 5), (700, 3)]
)
def test_remove_repeats_matches_brute_force(table, least, piece_phrases):
    texts = make_overlapping_texts(least, seed=least)
    documents = table(list(enumerate(texts)), DOCUMENT_SCHEMA)
    rows = sorted(
        remove_repeats(documents, least, piece_phrases=piece_phrases).collect()
    )
    assert [
        (list(map(tuple, row.removed)), row.kept) for row in rows
    ] == brute_force_deduplicate(texts, least)


@pytest.mark.parametrize(("width", "reach"), [(12, 4), (21, 12), (104, 96), (354, 346)])
def test_phrase_ranks_preserve_lexicographic_byte_order(width, reach):
    data, bounds = get_text_buffers(
        pa.array(make_overlapping_texts(width + reach, seed=width))
    )
    starts, rows, digests = repeats._find_triggers(data, bounds, width)
    trigger_ids = np.unique(digests, axis=0, return_inverse=True)[1].ravel()
    trigger_ends = starts + width
    ends = np.minimum(starts + width + reach, bounds[rows + 1])
    boundaries = repeats._pack_phrase_boundaries(
        trigger_ends, trigger_ends, ends, reach
    )
    dictionary, parse = repeats._rank_phrases(
        data, trigger_ends, ends - trigger_ends, boundaries, reach
    )
    phrases = dictionary.to_pylist()
    substrings = [data[start:end].tobytes() for start, end in zip(trigger_ends, ends)]
    assert phrases == sorted(set(phrases))
    assert [
        b"".join(phrases[rank] for rank in ranks) for ranks in parse.tolist()
    ] == substrings

    suffix_array, lcp_array = repeats._build_suffix_array(
        trigger_ids, dictionary, parse
    )
    suffixes = [(trigger_ids[row], substrings[row]) for row in suffix_array]
    assert suffixes == sorted(suffixes)
    for (left_id, left), (right_id, right), lcp in zip(
        suffixes, suffixes[1:], lcp_array
    ):
        assert left_id != right_id or lcp == len(os.path.commonprefix([left, right]))


def test_chunked_hashing_finds_same_triggers(monkeypatch):
    buffers = get_text_buffers(pa.array(make_overlapping_texts(33, seed=1)))
    expected = repeats._find_triggers(*buffers, 21)
    monkeypatch.setattr(repeats, "PARSED_BYTES_AT_ONCE", 50)
    assert all(map(np.array_equal, repeats._find_triggers(*buffers, 21), expected))


def test_skewed_trigger_join_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16})
    parse = spark.range(4000).select(
        F.col("id").alias("doc_key"), F.lit(7).alias("trigger")
    )
    joined = repeats._with_salt_counts(
        parse, parse.groupBy("trigger").count(), 4000, 10
    )
    partition_counts = (
        joined.groupBy(F.spark_partition_id(), "trigger", "pieces").count().toPandas()
    )
    assert set(zip(partition_counts.trigger, partition_counts.pieces)) == {(7, 400)}
    assert (
        partition_counts["count"].sum() == 4000
        and partition_counts["count"].max() < 4000 / 8
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(table):
    repeated_text = "a passage that is told twice"
    unique_text = "another line, said just once"
    rows = [
        (None, f"<{repeated_text}>"),
        (None, "x"),
        (1, f"({repeated_text})"),
        (1, unique_text),
    ]
    rows += [(2, None), (3, ""), *[(4, "one whole row that is repeated")] * 2]
    extra_columns = {
        "doc_key": F.lit("own"),
        "triggers": F.lit("own"),
        "kept": F.lit("old"),
    }
    cleaned = remove_repeats(
        table(rows, DOCUMENT_SCHEMA).withColumns(extra_columns), 20
    )
    expected_bytes = [b"<>", b"x", b"()", unique_text.encode(), b"", b"", b"", b""]
    assert_same_rows(
        cleaned.drop("removed"),
        [(*row, "own", "own", data) for row, data in zip(rows, expected_bytes)],
    )


def test_empty_input_returns_no_rows(table):
    assert remove_repeats(table([], DOCUMENT_SCHEMA)).collect() == []


def test_report_matches_brute_force_including_very_long_text(
    spark, table, tiny_dir, tmp_path
):
    texts = pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    long_text = random.Random(6).randbytes(150_000).hex()
    # The last two texts form a duplicate only if concatenated; matches must not span documents.
    texts += [
        None,
        long_text + long_text[1000:1200] + "!" + long_text[5000:5199],
        long_text[:150],
        long_text[150:300],
    ]
    table(list(enumerate(texts)), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, (spans, remaining) in enumerate(brute_force_deduplicate(texts, 200)):
        size = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(repeat_removal_report(spark, str(tmp_path)), expected)
