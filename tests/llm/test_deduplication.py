"""Tests for exact, near-duplicate and repeated-span deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, rtrim, sha2

from orderlens.llm import jaccard_join, queries, repeated_spans, statements
from orderlens.llm.cuckoo import CuckooFilter
from orderlens.llm.exact_dedup import DigestIndex, find_exact_copies
from orderlens.llm.jaccard_join import find_near_copies
from orderlens.llm.parity_sketch import Similarity
from orderlens.llm.repeated_spans import remove_repeated_spans
from orderlens.llm.suffix_sort import sort_suffixes
from tests.comparing import assert_matches
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_texts,
)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_cuckoo_filter_membership_deletion_and_overflow():
    members, non_members = (
        [sha256(f"{prefix}{i}") for i in range(5_000)] for prefix in "ab"
    )
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding(members)))
    assert (
        all(digest in cuckoo for digest in members)
        and sum(digest in cuckoo for digest in non_members) < 5
    )
    assert all(map(cuckoo.delete, members[:2_500]))
    assert (
        all(digest in cuckoo for digest in members[2_500:])
        and sum(digest in cuckoo for digest in members[:2_500]) < 5
    )
    assert not all(map(CuckooFilter().insert, members))


def test_exact_duplicates_match_sql_on_sample(spark, sample_dir):
    assert_matches(
        queries.exact_copies(spark, sample_dir),
        statements.EXACT_DUPLICATES_SQL,
        sample_dir,
    )


def test_exact_deduplication_handles_edge_cases(odd_documents):
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    groups = {
        doc_id: [other_id for other_id in normalized if normalized[other_id] == text]
        for doc_id, text in normalized.items()
    }
    expected = [
        (i, min(group), len(group), i == min(group), sha256(normalized[i]))
        for i, group in groups.items()
    ]
    assert sorted(map(tuple, find_exact_copies(odd_documents).collect())) == sorted(
        expected
    )


def test_digest_index_handles_growth_removal_and_hash_collisions(spark, tmp_path):
    def add_batch(index, rows):
        decisions_df, index = index.add(documents(spark, rows))
        return {row.doc_id: row.keep_id for row in decisions_df.collect()}, index

    # "text 1" and "text 1!" hash to the same digest, so only a content comparison can distinguish them.
    colliding_index = replace(
        DigestIndex.empty(spark, 0),
        digest_of=lambda text: sha2(rtrim(text, lit("!")), 256),
    )
    keep_ids, index = add_batch(
        colliding_index,
        [(i, f"text {i}") for i in range(100, 400)] + [(500, "text 100!")],
    )
    assert all(doc_id == keep_id for doc_id, keep_id in keep_ids.items())
    index = index.save(str(tmp_path / "first"))
    index = index.remove(
        spark.createDataFrame([(100,), (101,), (999,)], "doc_id long")
    ).save(str(tmp_path / "second"))
    filters_by_shard = {
        row.shard: CuckooFilter(bytes(row.slots)) for row in index.filters.collect()
    }
    assert all(
        row.digest in filters_by_shard[row.shard] for row in index.contents.collect()
    )
    assert not any(sha256("text 101") in cuckoo for cuckoo in filters_by_shard.values())

    new_rows = [
        (1, "text 100"),
        (2, "text 101"),
        (3, "text  102"),
        (4, "text 100!"),
        (5, "text 101"),
        (6, "text 103!"),
    ]
    assert add_batch(index, new_rows)[0] == {1: 1, 2: 2, 3: 102, 4: 500, 5: 2, 6: 6}


def near_duplicates_by_brute_force(
    texts: dict[int, str], width: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        overlap = len(shingles[left_id] & shingles[right_id])
        if Fraction(
            overlap, len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ) >= Fraction(threshold):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def test_near_duplicates_match_sql_on_sample(spark, sample_dir):
    assert_matches(
        queries.near_copies(spark, sample_dir),
        statements.NEAR_DUPLICATES_SQL,
        sample_dir,
    )


def test_near_deduplication_handles_edge_cases(odd_documents):
    actual = sorted(map(tuple, find_near_copies(odd_documents).collect()))
    assert actual == near_duplicates_by_brute_force(EDGE_CASE_TEXTS, 5, "0.8")


@pytest.mark.parametrize(
    ("width", "threshold", "part_documents"),
    [(3, "0.9", 4), (5, "0.8", 1_000), (1, "0.5", 10)],
)
def test_no_false_negatives_near_threshold_or_in_split_buckets(
    spark, width, threshold, part_documents
):
    texts = [
        apply_random_edits(generate_text(1, 150), seed, 1 + seed % 5)
        for seed in range(90)
    ]
    texts += [
        generate_text(2, n_words)
        for n_words in (
            1,
            2,
            3,
            5,
            9,
            11,
            12,
            20,
            22,
            38,
            42,
            47,
            60,
            74,
            90,
            110,
            122,
            300,
            333,
        )
    ]
    texts += [
        f"{generate_text(3, 80)} {generate_text(seed, seed % 20)}"
        for seed in range(100, 150)
    ]
    random.Random(0).shuffle(texts)
    actual_df = find_near_copies(
        documents(spark, enumerate(texts)), width, float(threshold), part_documents
    )
    assert sorted(map(tuple, actual_df.collect())) == near_duplicates_by_brute_force(
        dict(enumerate(texts)), width, threshold
    )


def spy_on_row_counts(monkeypatch, module, name: str) -> list[int]:
    """Patch a module function and return a list that records the input row count of each call."""
    counts, original = [], getattr(module, name)

    def spy(df, *args):
        counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, name, spy)
    return counts


def test_candidates_just_below_threshold_are_pruned_before_fetching_text(
    spark, monkeypatch
):
    texts = [
        *(apply_random_edits(generate_text(1, 300), seed, 6) for seed in range(150)),
        apply_random_edits(apply_random_edits(generate_text(1, 300), 7, 6), 999, 1),
    ]
    compared_counts, fetched_counts = (
        spy_on_row_counts(monkeypatch, jaccard_join, name)
        for name in ("_suspects", "_linked")
    )
    actual_df = find_near_copies(
        documents(spark, enumerate(texts)), 3, 0.9, part_documents=40
    )
    assert sorted(map(tuple, actual_df.collect())) == near_duplicates_by_brute_force(
        dict(enumerate(texts)), 3, "0.9"
    )
    assert 0 < sum(fetched_counts) < len(texts) < sum(compared_counts)


def test_sketch_distance_bounds_set_difference_and_similar_sets_share_blocks():
    similarity = Similarity(1, 0.8)
    for size in range(1, 200):
        smaller, larger = (
            similarity.hashes(generate_text(size, n_words, 10**9).encode())
            for n_words in (size, size * 5 // 4)
        )
        band = similarity.bands(len(smaller))[-1]
        assert band in similarity.bands(len(larger))
        distance = np.bitwise_count(
            similarity.sketch(smaller, band) ^ similarity.sketch(larger, band)
        ).sum()
        assert distance <= len(larger) - len(smaller)
        matching_blocks = (
            similarity.block_keys(smaller, band) == similarity.block_keys(larger, band)
        ).sum()
        assert (
            matching_blocks
            >= max(
                similarity.equal_blocks(len(hashes), band)
                for hashes in (smaller, larger)
            )
            >= 1
        )


@pytest.mark.parametrize("modulus", [2**31 - 1, 1_009])
def test_suffix_sort_handles_hash_collisions(modulus):
    rng = np.random.default_rng(0)
    for _ in range(20):
        data = rng.integers(0, 2, 300, np.uint8)
        starts, lengths, groups = (
            rng.integers(0, 260, 30),
            rng.integers(0, 40, 30),
            np.sort(rng.integers(0, 3, 30)),
        )
        order, lcp_array = sort_suffixes(data, starts, lengths, groups, modulus)
        suffixes = [
            (groups[i], data[starts[i] : starts[i] + lengths[i]].tobytes())
            for i in order
        ]
        assert sorted(order) == list(range(30)) and suffixes == sorted(suffixes)
        for (group, suffix), (next_group, next_suffix), lcp in zip(
            suffixes, suffixes[1:], lcp_array[1:]
        ):
            expected_lcp = max(
                size
                for size in range(min(len(suffix), len(next_suffix)) + 1)
                if suffix[:size] == next_suffix[:size]
            )
            assert lcp == (expected_lcp if group == next_group else -1)


def spans_by_brute_force(texts: dict[int, str], length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return rows


def collect_removed_spans(df, **options) -> list[tuple]:
    rows = remove_repeated_spans(df, **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def test_span_removal_matches_brute_force_on_sample(spark, sample_dir):
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in spans_by_brute_force(
            load_sample_texts(sample_dir), 100
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_span_removal(spark, sample_dir).collect()))
        == expected
    )


def test_span_removal_handles_edge_cases(odd_documents):
    assert collect_removed_spans(odd_documents) == spans_by_brute_force(
        EDGE_CASE_TEXTS, 100
    )


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(100, 5), (100, 20_000), (12, 7), (1, 50)]
)
def test_span_removal_at_min_length_and_with_split_hot_anchors(
    spark, length, hot_anchor
):
    rng = random.Random(0)
    passage = generate_text(1, 60)
    texts = [
        f"{generate_text(seed, 9, 3)}{passage[rng.randrange(40) :][: 97 + seed % 9]}{generate_text(-seed, 9, 3)}"
        for seed in range(60)
    ]
    texts += [
        "".join(rng.choices("ab", k=400)),
        "ab" * 200,
        "é" * 99,
        "x" + "é" * 50,
        passage[:99],
        passage[:100],
    ]
    actual = collect_removed_spans(
        documents(spark, enumerate(texts)), min_length=length, hot_anchor=hot_anchor
    )
    assert actual == spans_by_brute_force(dict(enumerate(texts)), length)


def test_periodic_text_is_deduplicated_map_side(spark, monkeypatch):
    phrase = "a short phrase, "
    interrupted_runs = ("=" * 333 + "|") * 40 + "-=" * 700
    texts = [
        "=" * 200_000,
        phrase * 9_000,
        interrupted_runs,
        generate_text(1, 30) + phrase * 50 + generate_text(2, 30),
        generate_text(3, 400) * 40,
    ]
    compared_counts = spy_on_row_counts(monkeypatch, repeated_spans, "_compared")
    assert collect_removed_spans(
        documents(spark, enumerate(texts))
    ) == spans_by_brute_force(dict(enumerate(texts)), 100)
    assert sum(compared_counts) < sum(map(len, texts)) / 100


@pytest.mark.parametrize(
    "operator", [find_exact_copies, find_near_copies, remove_repeated_spans]
)
def test_empty_input_returns_no_rows(no_documents, operator):
    assert operator(no_documents).collect() == []


def test_remove_is_noop_for_empty_ids_or_empty_index(
    spark, odd_documents, no_documents
):
    _, index = (
        DigestIndex.empty(spark, 10)
        .remove(odd_documents)
        .add(documents(spark, [(1, "a")]))
    )
    assert [row.doc_id for row in index.remove(no_documents).contents.collect()] == [1]
