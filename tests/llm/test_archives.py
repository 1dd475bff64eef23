"""Tests for WARC archive I/O and the capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from orderlens.llm import queries
from orderlens.llm.capture_index import (
    summarize_capture_histories,
    index_captures,
    loser_tree_merge,
    url_key,
)
from orderlens.llm.warc import (
    iter_archive_records,
    read_archives,
    iter_record_batches,
    write_archives,
)
from tests.llm.samples import pages, generate_text, read_table_rows

# Synthetic data: the third page mimics a WARC record boundary, and the fourth URL mimics a header line.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀"),
    (4, "http://example.org/a\r\nWARC-Type: revisit", generate_text(1, 200_000)),
    (5, "https://WWW.example.org:443/?b=1&a=2#top", "same"),
    (-6, "http://example.org?a=2&b=1", "same"),
    (7, "not a url", "twice"),
    (7, "not a url", "twice"),
    (None, "http://example.org/", "nameless"),
]


def expected_records(
    payloads: dict[int, str | None], min_bytes: int = 0
) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted(payloads.items()):
        data = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(data, page_id)
            if len(data) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        rows.append(
            (
                page_id,
                len(data),
                base64.b32encode(hashlib.sha1(data).digest()).decode(),
                *type_and_ref,
            )
        )
    return rows


@pytest.mark.parametrize("runs", range(10))
def test_loser_tree_merge_is_stable(runs):
    rng = random.Random(runs)
    # 1 and 1.0 compare equal, so their types show which run each tied value came from.
    sorted_runs = [
        sorted(map((int, float)[run % 2], rng.choices(range(9), k=rng.randrange(12))))
        for run in range(runs)
    ]
    assert list(map(repr, loser_tree_merge(sorted_runs))) == list(
        map(repr, sorted(sum(sorted_runs, [])))
    )


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://me@WWW.Example.org:443?b=1&a=2#top") == "org,example)/?a=2&b=1"
    )
    assert url_key("http://m.example.org:8080/A/") == "org,example,m:8080)/a/"
    assert url_key("Not a URL") == "not a url"


def test_archived_captures_match_reference_on_sample(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"] for page in read_table_rows(sample_dir, "pages")
    }
    assert sorted(
        row[:5] for row in queries.archived_captures(spark, sample_dir).collect()
    ) == expected_records(payloads)


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    archives_df = write_archives(
        pages(spark, EDGE_CASE_PAGES),
        str(tmp_path / "a b%"),
        min_revisit_bytes=min_bytes,
    )
    records = sorted(read_archives(archives_df).collect())
    payloads = {
        page_id: html for page_id, _, html in EDGE_CASE_PAGES if page_id is not None
    }
    actual = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in records
    ]
    assert actual == expected_records(payloads, min_bytes)
    for row in records:
        assert row.payload == (
            None if row.refers_to else (payloads[row.page_id] or "").encode()
        )
        member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
    assert index_captures(archives_df).count() == len(records)


def test_captures_are_globally_sorted_across_many_runs(spark, tmp_path):
    rows = [
        (i, f"http://example.org/{0 if i % 3 == 0 else i % 17}", f"version {i % 5}")
        for i in range(300)
    ]
    captured_at = timestamp_seconds(col("page_id") * 7919 % 100)
    archives_df = write_archives(
        pages(spark, rows), str(tmp_path), captured_at=captured_at, archive_bytes=5_000
    )
    index_df = index_captures(archives_df, range_captures=30)
    expected = sorted(
        rows, key=lambda row: (url_key(row[1]), row[0] * 7919 % 100, row[0])
    )
    assert archives_df.count() > 10
    assert sorted((row.position, row.page_id) for row in index_df.collect()) == [
        (i, row[0]) for i, row in enumerate(expected)
    ]
    hot_key_row = (
        summarize_capture_histories(index_df)
        .filter("url_key = 'org,example)/0'")
        .first()
    )
    assert (hot_key_row.first_position, hot_key_row.captures, hot_key_row.versions) == (
        0,
        sum(row[1].endswith("/0") for row in rows),
        5,
    )


def test_truncated_archive_raises(spark, tmp_path):
    archive_uri = (
        write_archives(pages(spark, EDGE_CASE_PAGES[2:3]), str(tmp_path))
        .first()
        .archive
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        Path(archive_uri.removeprefix("file:")).read_bytes()[:-9]
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_archive_records(f"file:{tmp_path}/cut.warc.gz"))


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert (
        index_captures(write_archives(pages(spark, []), str(tmp_path))).collect() == []
    )


def test_large_pages_are_read_in_small_batches(spark, tmp_path):
    rows = [(i, None, f"{i:02}" * 50_000) for i in range(21)]
    (archive_row,) = write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path)
    ).collect()
    batches = list(iter_record_batches(archive_row.archive, max_bytes=150_000))
    assert [len(batch) for batch in batches] == [2] * 10 + [1]
    actual = {
        row["page_id"]: row["payload"] for batch in batches for row in batch.to_pylist()
    }
    assert actual == {page_id: html.encode() for page_id, _, html in rows}


def test_indexes_third_party_archive(spark, tmp_path):
    # Synthetic archive: a warcinfo record, a request, a response without a digest, and a revisit of that response.
    def build_record(number, record_type, extra_headers, block):
        header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:uuid:0000-{number}>\r\n{extra_headers}"
        header += f"WARC-Date: 2020-01-0{number}T00:00:00Z\r\nWARC-Target-URI: http://example.org/\r\n"
        return gzip.compress(
            f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        )

    digest = expected_records({0: "hello"})[0][2]
    revisit_headers = (
        f"WARC-Refers-To: <urn:uuid:0000-3>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    )
    records = [
        ("warcinfo", "", "a: b"),
        ("request", "", "GET /"),
        ("response", "", "HTTP/1.1 200 OK\r\n\r\nhello"),
    ]
    members = (
        build_record(number, *fields)
        for number, fields in enumerate([*records, ("revisit", revisit_headers, "")], 1)
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    archives_df = spark.createDataFrame(
        [(f"file:{tmp_path}/a.warc.gz", 4)], "archive string, records long"
    )
    response, revisit = index_captures(archives_df).orderBy("position").collect()
    assert (response.payload_bytes, response.payload_digest) == (
        5,
        digest,
    ) and revisit.refers_to == response.page_id


def test_empty_input_returns_no_records_or_histories(spark, tmp_path):
    archives_df = write_archives(pages(spark, []), str(tmp_path))
    assert (
        read_archives(archives_df).collect()
        == summarize_capture_histories(index_captures(archives_df)).collect()
        == []
    )
