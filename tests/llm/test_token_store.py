"""Tests for the ORC token store: round trips against the tokenizer library, file layout and data skipping."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate, chain
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from orderlens.llm import queries
from orderlens.llm.token_store import INDEX_STRIDE, TokenStore, compute_checksums
from orderlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.llm.test_tokens import library
from tests.plans import count_scanned_rows

TOKENIZER = "word_bpe_49k.json"
TEXTS = {10 * i: generate_text(i, 4 + i % 5) for i in range(20_000)}


def encode_texts(texts: dict[int, str]) -> dict[int, list[int]]:
    return {doc_id: [*library(TOKENIZER)(texts[doc_id]), 1] for doc_id in sorted(texts)}


def expected_checksums(texts: dict[int, str]) -> list[tuple]:
    ids = encode_texts(texts)
    offsets = accumulate(map(len, ids.values()), initial=0)
    return [
        (i, offset, len(ids[i]), zlib.crc32(struct.pack(f"<{len(ids[i])}I", *ids[i])))
        for i, offset in zip(ids, offsets)
    ]


def collect_token_ids(chunks_df) -> list[int]:
    return [
        token_id
        for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.start)
        for token_id in chunk.ids
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    corpus_df = documents(spark, TEXTS.items()).repartition(3)
    path = str(tmp_path_factory.mktemp("tokens"))
    return TokenStore.write(
        corpus_df,
        resolve_tokenizer_path(TOKENIZER),
        1,
        path,
        shards=2,
        chunk_tokens=32,
        stripe_bytes=150_000,
    )


@pytest.fixture(scope="module")
def stream():
    return list(chain(*encode_texts(TEXTS).values()))


def test_stored_sample_data_matches_expected_checksums(spark, sample_dir):
    assert sorted(
        queries.stored_tokens(spark, sample_dir).collect()
    ) == expected_checksums(load_sample_texts(sample_dir))


def test_store_handles_edge_cases_and_empty_input(
    odd_documents, no_documents, tmp_path
):
    edge_case_store, empty_store = (
        TokenStore.write(
            df, resolve_tokenizer_path(TOKENIZER), 1, str(tmp_path / name), shards=3
        )
        for name, df in (("odd", odd_documents), ("empty", no_documents))
    )
    assert sorted(
        compute_checksums(edge_case_store.chunks()).collect()
    ) == expected_checksums(EDGE_CASE_TEXTS)
    assert (
        collect_token_ids(edge_case_store.documents([8]))
        == encode_texts(EDGE_CASE_TEXTS)[8]
    )
    for chunks_df in (
        empty_store.chunks(),
        empty_store.documents([1]),
        empty_store.tokens(0, 9),
        edge_case_store.documents([]),
        edge_case_store.tokens(5, 5),
    ):
        assert compute_checksums(chunks_df).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(
            no_documents, resolve_tokenizer_path(TOKENIZER), 1, str(tmp_path / "odd")
        )


def test_pyarrow_reads_token_stream_in_order(store, stream):
    shards = [
        orc.ORCFile(Path(store.shard_folder, row.file))
        for row in store.manifest.orderBy("start").collect()
    ]
    assert len(shards) == 2 and all(
        shard.nstripes > 1 and shard.row_index_stride == INDEX_STRIDE
        for shard in shards
    )
    assert [
        token_id
        for shard in shards
        for ids in shard.read()["ids"].to_pylist()
        for token_id in ids
    ] == stream
    assert sum(shard.file_length for shard in shards) < 2 * len(stream)


def test_stripes_are_read_by_different_tasks(spark, store):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    chunks_df = TokenStore(session, str(Path(store.shard_folder).parent)).chunks()
    assert chunks_df.selectExpr("spark_partition_id()").distinct().count() > 2
    assert sorted(compute_checksums(chunks_df).collect()) == expected_checksums(TEXTS)


def test_document_lookup_skips_row_groups_using_row_index_and_bloom_filters(store):
    matched_df = store.documents([50, 150_000])
    assert collect_token_ids(matched_df) == list(
        chain(
            *encode_texts({doc_id: TEXTS[doc_id] for doc_id in (50, 150_000)}).values()
        )
    )
    assert count_scanned_rows(matched_df, "orc") <= 2 * INDEX_STRIDE
    # Each missing ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    missing_df = store.documents(range(5, 200_000, 20_000))
    assert (
        missing_df.collect() == []
        and count_scanned_rows(missing_df, "orc") <= INDEX_STRIDE
    )


@pytest.mark.parametrize(
    "share", [(0, 0.001), (0.3001, 0.3002), (0.45, 0.55), (0.999, 2)]
)
def test_token_range_scan_skips_unrelated_row_groups(store, stream, share):
    start, end = (int(fraction * len(stream)) for fraction in share)
    chunks_df = store.tokens(start, end)
    assert collect_token_ids(chunks_df) == stream[start:end]
    assert count_scanned_rows(chunks_df, "orc") <= chunks_df.count() + 2 * INDEX_STRIDE
