"""Test token counts and sequence packing against the reference tokenizer libraries."""

from __future__ import annotations

import math
import random
import struct
import zlib
from bisect import insort
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import queries
from orderlens.llm.packing import (
    MIN_FILL,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    build_packing_manifest,
    plan_packing,
)
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_texts,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def batch_tokenizer(name: str) -> Tokenizer:
    return Tokenizer(Path(resolve_tokenizer_path(name)).read_bytes(), Path(name).suffix)


def unpack_token_ids(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def encode_via_pre_tokens(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    unique_pre_tokens, indices, offsets = tokenizer.pre_tokens(
        pa.array(texts, pa.string())
    )
    encoded = tokenizer.encode(unique_pre_tokens).take(indices).to_pylist()
    return [
        unpack_token_ids(b"".join(encoded[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]


FRAGMENTS = [
    *" \n\t.,'▁\u00a0\u2003\u0301\u030cΣİß×語Éÿµ1",
    "  ",
    "the",
    "The",
    "s",
    "'s",
    "<|endoftext|>",
    "<s>",
    "é",
]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    assert batch_tokenizer(name).marks
    assert encode_via_pre_tokens(batch_tokenizer(name), texts) == list(
        map(library(name), texts)
    )


def test_texts_are_not_split_when_tokens_span_words():
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]
    )
    tokenizer = Tokenizer(tokenizers.Tokenizer(model).to_str().encode(), ".json")
    assert encode_via_pre_tokens(tokenizer, ["a a", "", "a  a"]) == [[3], [], [2, 1, 0]]


def test_whole_tokens_excludes_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    model = tokenizers.models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")])
    assert Tokenizer(
        tokenizers.Tokenizer(model).to_str().encode(), ".json"
    ).whole_tokens() == ["a", "ab", "b", "bc", "c"]


def test_token_counts_match_reference_on_sample_data(spark, sample_dir):
    rows = queries.token_counts(spark, sample_dir).collect()
    counts = {
        i: (len(text.encode()), len(library(TOKENIZER_FILES[0])(text)))
        for i, text in load_sample_texts(sample_dir).items()
    }
    assert sorted(row[:4] for row in rows) == [
        (i, *sizes, sizes[1] > 4096) for i, sizes in sorted(counts.items())
    ]
    assert sum(row.n_shortcut for row in rows) > 0.1 * sum(row.n_tokens for row in rows)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_count_tokens_handles_edge_cases_and_empty_input(
    odd_documents, no_documents, name
):
    rows = count_tokens(odd_documents, resolve_tokenizer_path(name)).collect()
    expected = Counter(
        (doc_id, len(library(name)(text or ""))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    assert count_tokens(no_documents, resolve_tokenizer_path(name)).collect() == []


def expected_sequence_fill(pieces, capacity: int) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


def sequence_lengths_from_plan(
    lengths: list[int], capacity: int, min_fill: float = MIN_FILL
) -> list[int]:
    """Assert that the plan places every token of every piece exactly once, and return the sorted sequence lengths."""
    token_positions = defaultdict(list)
    placements = []
    for step in plan_packing(Counter(lengths), capacity, min_fill):
        for i in range(step.pieces):
            sequence, slot = divmod(i, step.per_sequence)
            token_positions[step.length, step.first_rank + i] += range(
                step.skipped, step.skipped + step.size
            )
            placements.append(
                (
                    step.first_sequence + sequence,
                    step.first_offset + slot * step.size,
                    step.size,
                )
            )
    assert token_positions == {
        (n, rank): list(range(n))
        for n, count in Counter(lengths).items()
        for rank in range(count)
    }
    return sorted(expected_sequence_fill(placements, capacity).values())


def sequence_lengths_from_greedy_packing(
    lengths: list[int], capacity: int, max_sequences: int
) -> list[int]:
    """Return the sorted sequence lengths from worst-fit decreasing bin packing.

    The longest piece goes into the shortest sequence. A new sequence takes as many pieces of that length as fit.
    Once ``max_sequences`` is reached, pieces that do not fit are split.
    """
    pending, sequence_lengths = sorted(lengths), []
    while pending:
        size = pending.pop()
        if sequence_lengths and sequence_lengths[0] + size <= capacity:
            sequence_lengths[0] += size
        elif len(sequence_lengths) < max_sequences:
            sequence_lengths.append(size)
            while pending[-1:] == [size] and sequence_lengths[-1] + size <= capacity:
                sequence_lengths[-1] += pending.pop()
        else:
            insort(pending, sequence_lengths[0] + size - capacity)
            sequence_lengths[0] = capacity
        sequence_lengths.sort()
    return sequence_lengths


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_exactly_once(seed):
    rng = random.Random(seed)
    sequence_lengths = sequence_lengths_from_plan(
        [rng.randint(1, rng.choice([8, 64])) for _ in range(2_000)], 64
    )
    assert sum(sequence_lengths) > 0.98 * 64 * len(sequence_lengths)


@pytest.mark.parametrize("min_fill", [0.25, 0.9375, 1])
def test_plan_matches_greedy_packing(min_fill):
    for seed in range(200):
        rng = random.Random(seed)
        lengths = rng.choices(
            rng.sample(range(1, 65), rng.randint(1, 9)), k=rng.randint(1, 90)
        )
        max_sequences = math.ceil(sum(lengths) / (64 * min_fill))
        assert sequence_lengths_from_plan(
            lengths, 64, min_fill
        ) == sequence_lengths_from_greedy_packing(lengths, 64, max_sequences)


def test_pieces_over_half_capacity_are_split_to_fill_sequences():
    sequence_lengths = sequence_lengths_from_plan(
        random.Random(0).choices(range(2_100, 2_601), k=600), 4096
    )
    assert sum(sequence_lengths) > 0.98 * 4096 * len(sequence_lengths)


def test_plan_size_does_not_grow_with_corpus_size():
    assert len(plan_packing({100: 10**12 + 1, 1: 10**12}, 4096)) < 10
    assert (
        len(
            plan_packing(
                {length: 10**12 + length for length in range(2_100, 2_601)}, 4096
            )
        )
        < 10_000
    )
    with pytest.raises(ValueError):
        plan_packing({65: 1}, 64)


def test_packing_preserves_tokens_and_fills_sequences_on_sample_data(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    encoded = {
        i: [*library(TOKENIZER_FILES[1])(text), 2]
        for i, text in load_sample_texts(sample_dir).items()
    }
    packed_counts = Counter()
    for doc_id, start, length, crc, doc_tokens, *_ in sorted(pieces):
        ids = encoded[doc_id]
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids))
        assert crc == zlib.crc32(
            struct.pack(f"<{length}I", *ids[start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    sequence_lengths = expected_sequence_fill(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 4096
    )
    assert sum(sequence_lengths.values()) > 0.98 * 4096 * len(sequence_lengths)


def assert_round_trip(documents_df, texts, copies):
    pieces_df = split_into_pieces(
        documents_df, resolve_tokenizer_path(TOKENIZER_FILES[1]), end_id=2, capacity=128
    )
    packed_df = pack_pieces(pieces_df, 128, copies)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 128, pad_id=7).collect()
    }
    assert all(
        unpack_token_ids(row.ids)[row.n_tokens :] == [7] * (128 - row.n_tokens)
        for row in sequences.values()
    )
    actual = [
        (row.sequence_id, row.doc_id, *token)
        for row in packed_df.collect()
        for token in enumerate(
            unpack_token_ids(sequences[row.sequence_id].ids)[
                row.offset : row.offset + row.length
            ],
            row.start,
        )
    ]
    expected = (
        (i, *token)
        for i, text, *_ in texts
        for token in enumerate([*library(TOKENIZER_FILES[1])(text or ""), 2])
    )
    assert Counter(token[1:] for token in actual) == Counter(expected)
    return actual


def test_packing_round_trips_edge_cases_and_empty_input(odd_documents, no_documents):
    assert_round_trip(odd_documents, EDGE_CASE_ROWS, copies=1)
    empty_df = pack_pieces(
        split_into_pieces(
            no_documents, resolve_tokenizer_path(TOKENIZER_FILES[1]), end_id=2
        )
    )
    assert empty_df.collect() == assemble_sequences(empty_df).collect() == []


def test_split_pieces_round_trip_and_copies_never_share_a_sequence(spark):
    texts = [(i, generate_text(i, 17 if i < 100 else 2)) for i in range(110)] * 2
    tokens = assert_round_trip(documents(spark, texts), texts, copies=2)
    assert (
        len(set(tokens))
        == len(tokens)
        > 0.95 * 128 * len({token[0] for token in tokens})
    )


def test_manifest_matches_packed_pieces_including_splits(spark):
    documents_df = documents(
        spark, [(i or None, generate_text(i, 17)) for i in range(60)] * 2
    )
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    pieces = pack_pieces(
        split_into_pieces(documents_df, tokenizer_path, 2, 128), 128
    ).collect()
    expected = Counter(
        (*piece[:3], zlib.crc32(piece.ids), piece.doc_tokens, *piece[-2:])
        for piece in pieces
    )
    assert (
        len(pieces) > 120
        and Counter(
            map(
                tuple,
                build_packing_manifest(documents_df, tokenizer_path, 2, 128).collect(),
            )
        )
        == expected
    )
    assert (
        build_packing_manifest(documents_df.limit(0), tokenizer_path, 2).collect() == []
    )
