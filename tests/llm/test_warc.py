import base64
import hashlib
import random
import struct

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from scarpline.llm.warc import archived_pages, read_archive, write_archive
from tests.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_page_record(
    page_id: int | None, html: str, refers_to: int | None = None
) -> tuple:
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    record_type = "response" if refers_to is None else "revisit"
    return page_id, len(html.encode()), digest, record_type, refers_to


def test_edge_case_pages_round_trip_with_revisit_records(
    spark, table, tmp_path, as_if_large
):
    # Inject fake WARC headers to verify that neither URLs nor payloads can corrupt a record.
    fake_headers = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\0"
    long_html = "long " * 400_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, fake_headers, fake_headers),
        (None, "u", fake_headers),
        (4, "u", long_html),
    ]
    rows += [
        (5, "u", "twice"),
        (5, "u", "twice"),
        *((n, "u", "hot") for n in range(10, 60)),
    ]
    pages = table(rows, PAGE_SCHEMA).withColumns(
        {"payload": F.lit(0), "content_key": F.lit(0)}
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")

    records = [
        (1, "", 2),
        (2, ""),
        (3, fake_headers),
        (None, fake_headers, 3),
        (4, long_html),
    ]
    records += [
        (5, "twice"),
        (5, "twice"),
        (59, "hot"),
        *((n, "hot", 59) for n in range(10, 59)),
    ]
    expected = [expected_page_record(*record) for record in records]
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_archived_pages_match_reference_deduplication(spark, small_dir):
    source_rows = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    pages = sorted((page["page_id"], page["html"] or "") for page in source_rows)
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        expected_page_record(
            n, html, max_id_by_html[html] if max_id_by_html[html] != n else None
        )
        for n, html in pages
    ]
    assert_same_rows(archived_pages(spark, small_dir), expected)


def test_empty_input_produces_empty_archive(spark, table, tmp_path):
    table([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_bundles_are_valid_zstandard_and_seekable_by_frame(spark, table, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", random.Random(n).randbytes(300).hex())
        for n in range(60)
    ]
    pages = table(rows, PAGE_SCHEMA).coalesce(1)
    index = write_archive(pages, str(tmp_path), frame_bytes=4000, bundle_bytes=15_000)
    entries = sorted(index.collect(), key=lambda entry: entry.page_id)
    assert len({entry.bundle for entry in entries}) > 1
    (tmp_path / "bundles" / "left-by-a-lost-task.warc.zst").write_bytes(b"cut off")
    loaded = read_archive(spark, str(tmp_path)).select(
        "page_id", "url", F.col("payload").cast("string")
    )
    assert_same_rows(loaded, rows)

    path = tmp_path / "bundles" / entries[0].bundle
    content = path.read_bytes()
    bundle_entries = [entry for entry in entries if entry.bundle == path.name]
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    num_frames, flags, magic = struct.unpack("<IBI", content[-9:])
    assert (num_frames, flags, magic) == (
        bundle_entries[-1].frame + 1,
        0,
        0x8F92EAB1,
    ) and 1 < num_frames < len(bundle_entries)
    frame_sizes = [
        size for _, size in struct.iter_unpack("<II", content[-9 - 8 * num_frames : -9])
    ]
    assert sum(frame_sizes) == len(decompressed)
    for entry in bundle_entries:
        header_prefix = (
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{entry.record_id}>"
        )
        assert decompressed.startswith(
            header_prefix.encode(), sum(frame_sizes[: entry.frame]) + entry.offset
        )

    # Corrupting the first frame must not affect reading a record from the last frame.
    path.write_bytes(content[:40] + bytes(20) + content[60:])
    requested_ids = table(
        [(bundle_entries[-1].record_id,), ("unknown",)], "record_id string"
    )
    (record,) = read_archive(spark, str(tmp_path), requested_ids).collect()
    assert record.payload.decode() == rows[bundle_entries[-1].page_id][2]
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, str(tmp_path)).collect()
