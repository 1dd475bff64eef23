"""Test ranked search against brute-force BM25 scoring."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from orderlens.llm import queries, statements
from orderlens.llm.lexical_search import (
    TERM_PATTERN,
    TermScores,
    LexicalIndex,
    BM25Params,
    find_top_k_documents,
)
from tests.comparing import assert_matches
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    read_table_rows,
)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def ranked_by_brute_force(
    texts: dict, query_texts: dict, k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    def count_terms(text):
        return Counter(re.findall(TERM_PATTERN, (text or "").encode().lower().decode()))

    term_freqs = {
        doc_id: tf for doc_id, text in texts.items() if (tf := count_terms(text))
    }
    doc_freqs = Counter(chain(*term_freqs.values()))
    total_length = sum(map(Counter.total, term_freqs.values()))
    idf = {
        t: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq + 1)))
        for t, doc_freq in doc_freqs.items()
    }
    norms = {
        doc_id: 100 - b + b * tf.total() * len(term_freqs) // total_length
        for doc_id, tf in term_freqs.items()
    }
    ranking = []
    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in sorted(query_texts.items())
    ):
        scores = {
            i: sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norms[i]))
                for t in query_terms
                if t in tf
            )
            for i, tf in term_freqs.items()
        }
        top_docs = sorted(
            (doc_id for doc_id in scores if scores[doc_id] > 0),
            key=lambda i: (-scores[i], i),
        )[:k]
        ranking += [
            (item_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_docs, 1)
        ]
    return ranking


def test_search_matches_brute_force_on_sample_data(spark, sample_dir):
    result_df = queries.benchmark_matches(spark, sample_dir)
    query_texts = {
        row["item_id"]: row["text"] for row in read_table_rows(sample_dir, "benchmark")
    }
    assert sorted(result_df.collect()) == ranked_by_brute_force(
        load_sample_texts(sample_dir), query_texts
    )
    assert_matches(result_df, statements.BENCHMARK_MATCHES_SQL, sample_dir)


def test_search_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    index = LexicalIndex.build(odd_documents)
    queries_df = odd_documents.withColumnRenamed("doc_id", "item_id")
    assert sorted(index.search(queries_df).collect()) == ranked_by_brute_force(
        EDGE_CASE_TEXTS, EDGE_CASE_TEXTS
    )
    assert index.search(queries_df.limit(0)).collect() == []
    assert LexicalIndex.build(no_documents).search(queries_df).collect() == []


def test_ties_break_by_doc_id_across_segments_blocks_and_merges(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        i: generate_text(i % 40 if i % 3 else 0, 12, vocabulary=30)
        for i in rng.sample(range(-100, 900), 300)
    }
    query_texts = {
        i: generate_text(100 + i, 1 + i % 6, vocabulary=35) for i in range(25)
    }
    index = LexicalIndex.build(documents(spark, texts.items()), segment_bytes=600).save(
        str(tmp_path / "index")
    )
    assert index.postings.select("segment").distinct().count() > 20
    result_df = index.search(
        items(spark, query_texts.items()),
        3,
        BM25Params(12, 75),
        block_terms=20,
        merged_lists=3,
    )
    assert sorted(result_df.collect()) == ranked_by_brute_force(
        texts, query_texts, 3, 12, 75
    )


@pytest.mark.parametrize("seed", range(3))
def test_accumulator_pruning_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    for _ in range(300):
        postings = [
            np.sort(rng.choice(40, size, replace=False))
            for size in np.sort(rng.integers(1, 41, 5))
        ]
        term_scores = [
            rng.integers(1, 2 + 40 // len(doc_ids), len(doc_ids))
            for doc_ids in postings
        ]
        totals = sum(
            np.bincount(doc_ids, weights, 40)
            for doc_ids, weights in zip(postings, term_scores)
        )
        top_docs, scores, _ = find_top_k_documents(
            [TermScores(*pair, pair[1].max()) for pair in zip(postings, term_scores)],
            40,
            3,
        )
        assert (
            top_docs.tolist()
            == sorted(np.flatnonzero(totals), key=lambda i: (-totals[i], i))[:3]
        )
        assert scores.tolist() == totals[top_docs].tolist()


def test_common_terms_affect_ranking_without_creating_accumulators():
    rare = TermScores(np.array([5, 6, 7]), np.array([50, 50, 50]), 50)
    common = TermScores(np.arange(999), np.arange(999) % 8 + 1, 8)
    top_docs, scores, num_accumulators = find_top_k_documents([rare, common], 999, 2)
    assert (top_docs.tolist(), scores.tolist(), num_accumulators) == (
        [7, 6],
        [58, 57],
        3,
    )
