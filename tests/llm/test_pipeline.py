"""Tests for the pipeline stages from raw documents to packed sequences."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from orderlens.llm.mixing import plan_mix
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_tokens import TOKENIZER_FILES, library, unpack_token_ids

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", {1, 2, 3, 7, 9, 10, 11}),
        ("exact_dedup", {2, 5, 2**40}),
        ("near_dedup", {5, 6, 11, 2**40}),
    ],
)
def test_filter_stage_drops_expected_edge_case_rows(
    spark, odd_documents, name, dropped
):
    result_df = STAGES[name](spark, odd_documents, "")
    rows = result_df.collect()
    assert result_df.dtypes == odd_documents.dtypes and set(rows) <= set(
        odd_documents.collect()
    )
    expected = sorted(
        (doc_id, text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id not in dropped
    )
    assert sorted((row.doc_id, row.text or "") for row in rows) == expected


def test_source_mix_matches_planned_copy_counts(spark, odd_documents):
    rows = STAGES["source_mix"](spark, odd_documents, "").collect()
    plan = plan_mix(odd_documents, (3, 1, 2), 1.5).collect()
    assert set(rows) <= set(odd_documents.collect())
    assert Counter(row.doc_id for row in rows) == Counter(
        {row.doc_id: row.copies for row in plan}
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, odd_documents):
    pieces = STAGES["packing"](spark, odd_documents, "").collect()
    expected = (
        (i, *token)
        for i, text, _ in EDGE_CASE_ROWS
        for token in enumerate([*library(TOKENIZER_FILES[1])(text or ""), 2])
    )
    actual = (
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, no_documents, name):
    assert STAGES[name](spark, no_documents, "").collect() == []


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path):
    clean = [(i, generate_text(i, 200), "ab"[i % 2]) for i in range(40)]
    low_quality = [(50, None), (51, "too short"), (52, "buy now " * 50)]
    duplicates = [
        (60, generate_text(1, 200).replace(" ", "\n", 2)),
        (61, apply_random_edits(generate_text(2, 200), 0, 2)),
        (62, generate_text(3, 200).upper()),
    ]
    documents(spark, clean + low_quality + duplicates).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The target for source a exceeds twice its size, which leaves source b a budget of exactly one epoch.
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == {
        i: 2 - i % 2 for i in range(40)
    }
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert len({(piece.sequence_id, piece.doc_id) for piece in pieces}) == len(pieces)
