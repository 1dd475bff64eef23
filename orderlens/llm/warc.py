"""Read and write pages as WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so an index can address it by offset. Tasks open the archives
through Arrow filesystems, which support local and mounted folders, HDFS and object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex, unix_seconds

from orderlens.llm.batches import iter_rows
from orderlens.llm.corpus import (
    deduplicate_by_id,
    null_to_empty,
    get_shuffle_partitions,
    encode_utf8,
    written,
)
from orderlens.operators.joins import join_lookup
from orderlens.storage.files import ManagedFolder

ARCHIVE_BYTES = 256 << 20
ARCHIVE_RECORDS = 100_000
BATCH_BYTES = 4 << 20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)

_RECORD_ID_TEMPLATE = "<urn:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A record's page metadata and archive location. For a revisit, ``refers_to`` identifies the original response."""

    page_id: int
    url: str
    captured_at: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    archive: str
    offset: int
    length: int


CAPTURE_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to a new subfolder of ``folder``.

    Among identical payloads of at least ``min_revisit_bytes``, the lowest page_id is written as the response
    and the rest as revisits. Returns a manifest (archive, records). Only the listed files are valid output:
    a failed task may leave an orphaned file, and its retry writes new ones.

    Null html and URLs are treated as empty, and a null ``captured_at`` defaults to the Unix epoch.
    URL bytes outside visible ASCII are percent-encoded, and long pages are not truncated. Rows with
    a null id are dropped and the rest are deduplicated by id. Other columns are ignored, and empty
    input produces no archives.
    """
    epoch_seconds = unix_seconds(
        lit(UNKNOWN_TIME) if captured_at is None else captured_at.cast("timestamp")
    )
    pages = deduplicate_by_id(pages, "page_id").select(
        col("page_id").cast("long"),
        null_to_empty("url").alias("url"),
        coalesce(epoch_seconds, lit(0)).alias("seconds"),
        encode_utf8("html").alias("payload"),
    )
    dedup_candidates = pages.filter(F.length("payload") >= min_revisit_bytes)
    hashed_pages = written(
        dedup_candidates.withColumn("payload", unhex(sha2("payload", 256)))
    )
    originals = hashed_pages.groupBy("payload").agg(
        F.min(struct("page_id", "url", "seconds")).alias("original")
    )
    revisits = (
        join_lookup(hashed_pages, originals, ["payload"])
        .filter("page_id != original.page_id")
        .select("page_id", "original")
    )
    destination = ManagedFolder(pages.sparkSession, folder, "crawl").path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(_encode_record(*page), compresslevel=1, mtime=0)
            for page in iter_rows(batches)
        )
        for file_index, first_member in zip(count(), members):
            archive = f"{destination}/{TaskContext.get().partitionId():05}-{file_index:03}-{uuid.uuid4().hex[:12]}.warc.gz"
            filesystem, path = _located(archive)
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for record_count, member in enumerate(
                    chain([first_member], members), 1
                ):
                    stream.write(member)
                    if (
                        stream.tell() >= archive_bytes
                        or record_count == ARCHIVE_RECORDS
                    ):
                        break
            yield pa.record_batch({"archive": [archive], "records": [record_count]})

    return written(
        pages.join(written(revisits), "page_id", "left").mapInArrow(
            write_partition, "archive string, records long"
        )
    )


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Hadoop URIs are unescaped and use ``s3a://`` for S3."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_warc_date(epoch_seconds: int) -> str:
    return (
        datetime.fromtimestamp(epoch_seconds, timezone.utc)
        .isoformat()
        .replace("+00:00", "Z")
    )


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _encode_record(
    page_id: int, url: str, epoch_seconds: int, payload: bytes, original: dict | None
) -> bytes:
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page_id),
        "WARC-Date": _format_warc_date(epoch_seconds),
        "WARC-Target-URI": quote(url, _VISIBLE_ASCII),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _RECORD_ID_TEMPLATE.format(original["page_id"]),
            "WARC-Refers-To-Target-URI": quote(original["url"], _VISIBLE_ASCII),
            "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
        }
    else:
        block += payload
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(1 << 14):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(1 << 14)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = data.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_page_id(record_id: str | None) -> int | None:
    """Parse the page id from a record id written by this module. Other formats, such as UUIDs, are hashed to an id."""
    if record_id is None:
        return None
    if match := re.fullmatch(_RECORD_ID_TEMPLATE.format(r"(-?\d+)"), record_id):
        return int(match[1])
    return int.from_bytes(hashlib.sha1(record_id.encode()).digest()[:8], signed=True)


def iter_archive_records(archive: str) -> Iterator[tuple[Capture, bytes | None]]:
    """Yield each capture with its payload (None for revisits). Runs on executors and raises on a corrupt archive."""
    filesystem, path = _located(archive)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for offset, length, record in _iter_gzip_members(stream):
            warc_headers, body = _parse_headers(record)
            if (record_type := warc_headers["warc-type"]) not in (
                "response",
                "revisit",
            ):
                continue
            http_headers, payload = _parse_headers(
                body[: int(warc_headers["content-length"])]
            )
            digest = warc_headers.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            ) or _payload_digest(payload)
            if record_type == "response" and _payload_digest(payload) != digest:
                raise ValueError(
                    f"The payload at offset {offset} of {archive} doesn't match its digest"
                )
            page_id, refers_to = _parse_page_id(
                warc_headers["warc-record-id"]
            ), _parse_page_id(warc_headers.get("warc-refers-to"))
            payload_bytes = (
                len(payload)
                if record_type == "response"
                else int(http_headers.get("content-length", 0))
            )
            url, captured_at = (
                warc_headers["warc-target-uri"],
                warc_headers["warc-date"],
            )
            capture = Capture(
                page_id,
                url,
                captured_at,
                record_type,
                refers_to,
                payload_bytes,
                digest,
                archive,
                offset,
                length,
            )
            yield capture, payload if record_type == "response" else None


def build_capture_batch(
    captures: list[Capture], **extra_columns: pa.Array
) -> pa.RecordBatch:
    types = (
        pa.int64() if field.endswith("long") else pa.string()
        for field in CAPTURE_SCHEMA.split(", ")
    )
    columns = map(pa.array, zip(*captures), types)
    return pa.record_batch(dict(zip(Capture._fields, columns)) | extra_columns)


def spread(archives: DataFrame) -> DataFrame:
    """Repartition the non-null archive paths evenly across reader tasks."""
    return (
        archives.select("archive")
        .dropna()
        .repartition(max(min(archives.count(), get_shuffle_partitions(archives)), 1))
    )


def iter_record_batches(
    archive: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield an archive's records in batches, flushing at ``max_bytes`` regardless of row count. Runs on executors."""

    def build_batch() -> pa.RecordBatch:
        return build_capture_batch(captures, payload=pa.array(payloads, pa.binary()))

    captures, payloads, buffered_bytes = [], [], 0
    for capture, payload in iter_archive_records(archive):
        captures.append(capture)
        payloads.append(payload)
        if (
            buffered_bytes := buffered_bytes + capture.length + len(payload or b"")
        ) >= max_bytes:
            yield build_batch()
            captures, payloads, buffered_bytes = [], [], 0
    if captures:
        yield build_batch()


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the listed archives into a DataFrame with the :class:`Capture` columns and each response's payload.

    Requests and other non-capture records are skipped. Null paths are dropped, duplicate paths are
    read once per occurrence, and empty input returns no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (archive,) in iter_rows(batches):
            yield from iter_record_batches(archive)

    return spread(archives).mapInArrow(
        read_partition, f"{CAPTURE_SCHEMA}, payload binary"
    )
