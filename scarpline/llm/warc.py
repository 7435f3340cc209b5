"""Read and write web archives as seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent frames, each holding a few complete WARC 1.1
records, followed by a seek table in Zstandard's seekable format. Any Zstandard tool can decompress
it to a plain WARC file. An archive is a directory containing ``bundles`` and a Parquet ``index``
that maps each record id to its bundle, frame and offset within the frame, so reading one record
decompresses only one frame.

Each task attempt writes bundles under unique names, and only bundles referenced by the index belong
to the archive. Orphaned files from a lost executor are therefore never read.
"""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import accumulate, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scarpline.operators.skew import skew_join
from scarpline.sources.folders import (
    ensure_checkpoint_dir,
    glob_paths,
    write_marker,
    new_scratch_path,
    resolve_task_file_system,
)

# Seek table layout: a skippable frame with the compressed and decompressed size of each data frame,
# ending in a footer with the frame count, a flags byte and a second magic number.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_HEADER = "<II"
SEEK_ENTRY = "<II"
SEEK_FOOTER = "<IBI"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

# Number of consecutive frames assigned to the same read task.
FRAMES_PER_READ = 8

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 128 << 10,
    bundle_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the archive's index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. A frame is flushed once it holds
    ``frame_bytes`` of records, so a larger page is never split; bundles roll over at
    ``bundle_bytes`` on disk. Records are timestamped with ``captured_at``, which defaults to now.
    ``archive_dir`` must be on storage shared by all executors and not already contain an archive.

    A null html is treated as empty, and a null or empty URL becomes ``about:blank``. Spaces,
    control characters and non-ASCII characters in URLs are percent-encoded. A null id sorts lowest.
    Duplicate rows produce duplicate records. Empty input produces an empty index. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
        .checkpoint()
    )

    # Tasks need a fully qualified URI; without a scheme they would write to their local disks.
    write_marker(spark, f"{archive_dir}/bundles/_STARTED")
    (bundles_uri,) = glob_paths(spark, f"{archive_dir}/bundles")

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = resolve_task_file_system(bundles_uri)
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        chunks = (
            batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        frames = _build_frames(rows, date, frame_bytes)
        for first_frame in frames:
            name, frame_sizes, index_entries = f"{uuid.uuid4().hex}.warc.zst", [], []
            with fs.open_output_stream(
                f"{directory}/{name}", compression=None
            ) as bundle:
                for content, records in chain([first_frame], frames):
                    location = {"bundle": name, "frame": len(frame_sizes)}
                    index_entries += [record | location for record in records]
                    frame_sizes.append(
                        (bundle.write(compressor.compress(content)), len(content))
                    )
                    if bundle.tell() >= bundle_bytes:
                        break
                seek_table = b"".join(
                    struct.pack(SEEK_ENTRY, *entry) for entry in frame_sizes
                )
                seek_table += struct.pack(
                    SEEK_FOOTER, len(frame_sizes), 0, SEEKABLE_MAGIC
                )
                bundle.write(
                    struct.pack(SEEK_HEADER, SKIPPABLE_MAGIC, len(seek_table))
                    + seek_table
                )
            yield pa.RecordBatch.from_pylist(index_entries, INDEX_SCHEMA)

    with_original_id = skew_join(
        payloads, originals, ["content_key"], "left", originals.count()
    )
    index = with_original_id.mapInArrow(write_bundles, from_arrow_schema(INDEX_SCHEMA))
    index.write.parquet(f"{archive_dir}/index")
    return spark.read.parquet(f"{archive_dir}/index")


def _build_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list]]:
    """Yield each frame's uncompressed content, with the ids and offsets of its records."""
    content, records = bytearray(), []
    for page in pages:
        record_id = _record_id(page["page_id"], page["content_key"])
        records.append(
            {"record_id": record_id, "page_id": page["page_id"], "offset": len(content)}
        )
        content += _format_record(page, record_id, date)
        if len(content) >= frame_bytes:
            yield content, records
            content, records = bytearray(), []
    if records:
        yield content, records


def _record_id(page_id: int | None, content_key: bytes) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}/{content_key.hex()}").urn


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record(page: dict, record_id: str, date: str) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_sha1(page['payload'])}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = (
            f"<{_record_id(page['original_id'], page['content_key'])}>"
        )
    else:
        block += page["payload"]
    headers["Content-Length"] = len(block)
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([b"WARC/1.1", lines.encode(), BLANK_LINE, block, BLANK_LINE])


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally only those whose ``record_id`` is in ``record_ids``.

    A revisit has a null ``payload`` and the record id of its response in ``refers_to``. Ids missing
    from the archive are ignored. A corrupt seek table, frame or payload raises an error.
    """
    index = spark.read.parquet(f"{archive_dir}/index")
    (bundles_uri,) = glob_paths(spark, f"{archive_dir}/bundles")
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = resolve_task_file_system(bundles_uri)
        decompressor = zstandard.ZstdDecompressor()
        frames = (frame for batch in batches for frame in batch.to_pylist())
        for name, bundle_frames in groupby(frames, itemgetter("bundle")):
            with fs.open_input_file(f"{directory}/{name}") as bundle:
                frame_offsets = _read_frame_offsets(bundle, name)
                for frame in bundle_frames:
                    start, end = frame_offsets[frame["frame"] : frame["frame"] + 2]
                    content = decompressor.decompress(
                        bundle.read_at(end - start, start)
                    )
                    records = [
                        _parse_record(content, offset) for offset in frame["offsets"]
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    # One small index row triggers a full frame read, so AQE must not coalesce partitions by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.withColumn("run", F.floor(F.col("frame") / FRAMES_PER_READ))
        .repartition(num_partitions, "bundle", "run")
        .groupBy("bundle", "run", "frame")
        .agg(F.collect_list("offset").alias("offsets"))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_frames, from_arrow_schema(RECORD_SCHEMA))
    )


def _read_frame_offsets(bundle: pa.NativeFile, name: str) -> list[int]:
    """Read a bundle's seek table and return the byte offsets of its frame boundaries."""
    footer_size = struct.calcsize(SEEK_FOOTER)
    entry_size = struct.calcsize(SEEK_ENTRY)
    bundle.seek(-footer_size, io.SEEK_END)
    num_frames, flags, magic = struct.unpack(SEEK_FOOTER, bundle.read(footer_size))
    if (flags, magic) != (0, SEEKABLE_MAGIC):
        raise ValueError(f"Bundle {name} does not end with a seek table.")
    bundle.seek(-footer_size - num_frames * entry_size, io.SEEK_END)
    entries = struct.iter_unpack(SEEK_ENTRY, bundle.read(num_frames * entry_size))
    return list(
        accumulate((compressed_size for compressed_size, _ in entries), initial=0)
    )


def _parse_record(content: bytes, offset: int) -> dict:
    headers_end = content.index(BLANK_LINE, offset)
    _, *lines = content[offset:headers_end].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        block_start = headers_end + len(BLANK_LINE)
        payload_start = content.index(BLANK_LINE, block_start) + len(BLANK_LINE)
        payload = content[payload_start : block_start + int(headers["Content-Length"])]
        if _sha1(payload) != digest:
            raise ValueError(
                f"The payload of record {headers['WARC-Record-ID']} is damaged."
            )
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": headers.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }


def archived_pages(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each page's record and payload metadata."""
    archive_dir = out_dir or new_scratch_path(spark, "archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), archive_dir)
    records = (
        read_archive(spark, archive_dir)
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("payload", "url")
        .checkpoint()
    )

    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop("payload_bytes")
    # Most responses have no revisits, so filter them out of the lookup table.
    originals = (
        responses.select(
            F.col("record_id").alias("refers_to"),
            F.col("page_id").alias("original_id"),
            "payload_bytes",
        )
        .join(revisits.select("refers_to").distinct().hint("merge"), "refers_to")
        .distinct()
        .checkpoint()
    )
    resolved_revisits = skew_join(
        revisits, originals, ["refers_to"], "left", originals.count()
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_id").alias("refers_to"),
    )
