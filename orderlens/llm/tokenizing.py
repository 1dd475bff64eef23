"""Batch tokenization that matches the underlying library's output while encoding each distinct word only once.

Texts are split into pre-tokens at boundaries that no token can span. A batch has far fewer distinct
pre-tokens than words, and only those are passed to the backend: ``sentencepiece`` for a ``.model`` file,
``tokenizers`` for a ``.json`` file. If a tokenizer has no safe boundaries, texts are encoded unsplit.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from orderlens.llm.batches import unflatten_bytes, flatten_bytes
from orderlens.llm.corpus import null_to_empty

BATCH_BYTES = 16 << 20
ID_BYTES = 4
MEMO_ENTRIES, MEMO_KEY_LENGTH = 1_000_000, 64

# Appended to a sentencepiece model, this protobuf message sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# Pre-tokenization is only enabled if these texts encode to the same ids with and without it.
_PROBE_TEXTS = [
    "One two, three.  It's e.g. 3.5, a.b",
    " a  b \n c\n\n  d\t e ",
    "Été là, 日本 語\u00a0 x ▁ y",
    "a ",
    " ",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_tokenizer_input(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(null_to_empty(text))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast the file at ``path`` and return a getter for use in tasks, which caches the tokenizer per worker."""
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(path).read_bytes(), "suffix": Path(path).suffix}
    )

    def get_tokenizer() -> Tokenizer:
        cache = broadcast.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer(cache["file"], cache["suffix"])
        return cache["tokenizer"]

    return get_tokenizer


class _SentencePieceBackend:
    def __init__(self, file: bytes) -> None:
        self._whole = sentencepiece.SentencePieceProcessor(model_proto=file)
        self._bare = sentencepiece.SentencePieceProcessor(
            model_proto=file + _NO_DUMMY_PREFIX
        )
        self.prefix = " " if self._whole.encode("a") != self._bare.encode("a") else ""

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self._whole.encode(texts, num_threads=1)

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        return self._bare.encode(parts, num_threads=1)

    def vocabulary(self) -> list[str]:
        return [
            self._bare.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(self._bare.get_piece_size())
        ]

    def unbreakable(self) -> list[str]:
        """Return the strings that must not be split.

        Merges span the whole text but only produce vocabulary tokens, so a boundary is safe if no token contains it.
        """
        return self.vocabulary()


class _HuggingFaceBackend:
    prefix = ""

    def __init__(self, file: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        encoded: list[list[int]] = []
        for start in range(0, len(parts), 512):
            batch = parts[start : start + 512]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids, offsets = (
                encoding.ids,
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1)).tolist(),
            )
            encoded += [ids[begin:end] for begin, end in pairwise(offsets)]
        return encoded

    def vocabulary(self) -> list[str]:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        decoder = tokenizers.decoders.ByteLevel()
        strings = [
            decoder.decode([token.removesuffix(suffix)])
            for token in self._tokenizer.get_vocab()
        ]
        return strings + [f" {string}" for string in strings if suffix]

    def unbreakable(self) -> list[str]:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return self.vocabulary() + added_tokens


def _find_pretoken_boundaries(data: np.ndarray, delimiters: str) -> np.ndarray:
    """Return pre-token start offsets: spaces after a visible character, other ``delimiters`` after an ASCII letter."""
    is_delimiter = np.zeros(256, bool)
    is_delimiter[list(delimiters.encode())] = True
    positions = np.flatnonzero(is_delimiter[data])
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3, prev2, prev1 = (padded[shift:][positions] for shift in range(3))
    # Characters with these UTF-8 lead bytes are never whitespace or sentencepiece's whitespace marker.
    after_two_byte = (prev2 >= 0xC3) & (prev2 <= 0xDF)
    after_three_byte = (prev3 >= 0xE4) & (prev3 <= 0xEF) | (prev3 == 0xE0)
    after_visible = (prev1 > 0x20) & (prev1 < 0x7F) | after_two_byte | after_three_byte
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return positions[np.where(data[positions] == 0x20, after_visible, after_letter)]


class Pieces(NamedTuple):
    """Concatenated token ``ids`` for a batch of texts, with the chunk boundary offsets in ``borders``.

    For each chunk, ``owners`` is the row index of its source text, ``starts`` is its token offset
    in that text, and ``text_tokens`` is that text's token count.
    """

    ids: np.ndarray
    borders: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    text_tokens: np.ndarray


class Tokenizer:
    """Batch tokenizer loaded from a tokenizer file. Does not add BOS/EOS tokens or truncate."""

    def __init__(self, file: bytes, suffix: str) -> None:
        self._library = {".model": _SentencePieceBackend, ".json": _HuggingFaceBackend}[
            suffix
        ](file)
        self._memo: dict[str, bytes] = {}

    @cached_property
    def marks(self) -> str:
        """The delimiters before which text can safely be split for this tokenizer."""
        data, offsets = flatten_bytes(pa.array(self._library.unbreakable()))
        for delimiters in (" .,", " "):
            if np.isin(
                _find_pretoken_boundaries(data, delimiters), offsets
            ).all() and self._passes_probes(delimiters):
                return delimiters
        return ""

    def _passes_probes(self, delimiters: str) -> bool:
        parts, text_offsets = self._cut(pa.array(_PROBE_TEXTS), delimiters)
        encoded = self._library.encode_parts(parts.cast(pa.large_string()).to_pylist())
        ids_per_text = [
            list(chain(*encoded[begin:end])) for begin, end in pairwise(text_offsets)
        ]
        return ids_per_text == self._library.encode_texts(_PROBE_TEXTS)

    def _cut(self, texts: pa.Array, delimiters: str) -> tuple[pa.Array, np.ndarray]:
        if delimiters and self._library.prefix:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_replace_slice(texts, 0, 0, self._library.prefix),
            )
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_pretoken_boundaries(data, delimiters)] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's dictionary index, and per-text offsets into the indices."""
        parts, text_offsets = self._cut(texts, self.marks)
        dict_encoded = parts.dictionary_encode()
        return (
            dict_encoded.dictionary.cast(pa.large_string()),
            dict_encoded.indices.to_numpy(),
            text_offsets,
        )

    def _merge(self, pre_tokens: list[str]) -> list[list[int]]:
        return (
            self._library.encode_parts(pre_tokens)
            if self.marks
            else self._library.encode_texts(pre_tokens)
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed as little-endian 32-bit integers."""
        strings = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._memo.get, strings))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses, self._merge([strings[index] for index in cache_misses])
        ):
            encoded[index] = array("I", ids).tobytes()
            if (
                len(self._memo) < MEMO_ENTRIES
                and len(strings[index]) <= MEMO_KEY_LENGTH
            ):
                self._memo[strings[index]] = encoded[index]
        return pa.array(encoded, pa.large_binary())

    def pieces(self, texts: pa.Array, eos_id: int, chunk_size: int) -> Pieces:
        """Encode each text, append ``eos_id`` and split the result into chunks of at most ``chunk_size`` tokens."""
        dictionary, indices, text_offsets = self.pre_tokens(texts)
        data, byte_offsets = flatten_bytes(self.encode(dictionary).take(indices))
        token_offsets = byte_offsets[text_offsets] // ID_BYTES
        token_counts = np.diff(token_offsets) + 1
        chunk_counts = -(-token_counts // chunk_size)
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = (
            np.arange(len(text_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[text_indices]
        ) * chunk_size
        boundaries = np.concatenate(
            [
                [0],
                np.cumsum(np.minimum(token_counts[text_indices] - starts, chunk_size)),
            ]
        )
        return Pieces(
            np.insert(data.view("<u4"), token_offsets[1:], eos_id),
            boundaries,
            text_indices,
            starts,
            token_counts[text_indices],
        )

    def whole_tokens(self) -> list[str]:
        """Return the vocabulary strings that encode to a single token on their own.

        Vocabulary membership is not enough: the fixed merge order can make an entry unreachable.
        """
        strings = sorted(set(self._library.vocabulary()))
        return [
            string
            for string, ids in zip(strings, self._merge(strings))
            if len(ids) == 1
        ]
