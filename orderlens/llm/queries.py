"""Queries that run each operator on its full input table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from orderlens.llm import urls
from orderlens.llm.capture_index import index_captures
from orderlens.llm.corpus import read_table, written
from orderlens.llm.exact_dedup import find_exact_copies
from orderlens.llm.host_quality import evaluate_quality
from orderlens.llm.jaccard_join import find_near_copies
from orderlens.llm.lexical_search import LexicalIndex, BM25Params
from orderlens.llm.mixing import plan_mix
from orderlens.llm.packing import build_packing_manifest
from orderlens.llm.repeated_spans import remove_repeated_spans
from orderlens.llm.site_lines import drop_site_boilerplate, extract_visible_text
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.token_store import TokenStore, compute_checksums
from orderlens.llm.tokenizing import resolve_tokenizer_path
from orderlens.llm.url_reputation import Rule, evaluate_urls, label_page_quality
from orderlens.llm.warc import write_archives
from orderlens.storage.scratch import resolve_output_folder

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_ID = 4096, 2
STORE_END_ID = 1
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2


def url_verdicts(
    spark: SparkSession, data_dir: str, suffix_list: str | None = None
) -> DataFrame:
    """Allow or block each page by its URL. Host reputation is derived from the quality of the crawled pages.

    Registered domains are resolved with the Public Suffix List file given by ``suffix_list`` or the
    PUBLIC_SUFFIX_LIST environment variable. If neither is set, only the limited ``urls.MULTI_LABEL_SUFFIXES`` are used.
    """
    suffix_list = suffix_list or os.environ.get("PUBLIC_SUFFIX_LIST")
    suffixes = (
        urls.read_suffix_list(spark, suffix_list)
        if suffix_list
        else urls.MULTI_LABEL_SUFFIXES
    )
    pages = read_table(spark, data_dir, "pages")
    return evaluate_urls(
        pages, label_page_quality(pages), URL_RULES, long_suffixes=suffixes
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        END_ID,
        SEQUENCE_TOKENS,
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 100 bytes and return per-document statistics and a hash of the remaining text."""
    removed_bytes = col("n_bytes") - length("kept")
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using its source as the host."""
    return evaluate_quality(read_table(spark, data_dir, "documents"), host="source")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and whether it exceeds the training sequence length."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path, SEQUENCE_TOKENS
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, dropping lines that appear on more than 1% and at least 3 of its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        urls.extract_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    return drop_site_boilerplate(written(texts), max_share=0.01, min_pages=3)


def archived_captures(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives under ``location``, read them back and merge them into one capture index."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), resolve_output_folder(spark, location)
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index_captures(archives).select(
        *columns, "url_key", "captured_at", "position"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        MIX_WEIGHTS,
        MIX_BUDGET,
        MIX_MAX_REPEATS,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_copies(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25 with k1 = 0.8 and b = 0.9."""
    index = LexicalIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(
        read_table(spark, data_dir, "benchmark"), k=10, scoring=BM25Params(8, 90)
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids as ORC to ``location``, and read back its position, length and checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    output_dir = resolve_output_folder(spark, location)
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        STORE_END_ID,
        output_dir,
    )
    return compute_checksums(store.chunks())
