"""Pack token sequences using shortest-pack-first histogram packing.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The plan uses only the histogram of piece lengths, so its size doesn't grow with the corpus. Pieces are
then joined to the plan by their rank among pieces of the same length. When lengths don't combine well, the
plan caps the number of sequences based on the total token count and splits the pieces that no longer fit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
)

from orderlens.llm.batches import split_batches_by_size, unflatten_bytes
from orderlens.llm.corpus import written
from orderlens.llm.tokenizing import (
    BATCH_BYTES,
    ID_BYTES,
    Tokenizer,
    broadcast_tokenizer,
    sanitize_tokenizer_input,
)
from orderlens.operators.joins import join_lookup
from orderlens.operators.running import with_running_totals

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

MIN_FILL = 0.99


class Placement(NamedTuple):
    """Assignment of equal-length ``pieces``, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each.

    It covers the ``size`` tokens after the first ``skipped`` tokens of each piece, which is usually the whole piece.
    """

    length: int
    first_rank: int
    pieces: int
    skipped: int
    size: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, min_fill: float = MIN_FILL
) -> list[Placement]:
    """Assign pieces to the currently shortest sequences, in descending order of length.

    Sequences with the same layout form a pattern, stored as just a count and a range of ids. New sequences take
    as many pieces of one length as fit; otherwise a corpus of equal-length pieces would stay unpacked. The sequence
    count is capped at the number needed to hold all tokens at ``min_fill``, rounded up. A piece that no longer fits
    is split to fill the shortest sequence, and its remainder is requeued.
    """
    if invalid_lengths := [
        length for length in histogram if not 0 < length <= capacity
    ]:
        raise ValueError(
            f"A piece of {invalid_lengths[0]} tokens doesn't fit sequences of {capacity}"
        )
    total_tokens = sum(length * count for length, count in histogram.items())
    patterns = _PatternHeap(
        capacity, -(-total_tokens // max(int(capacity * min(min_fill, 1)), 1))
    )
    pending = sorted((-length, length, 0, count) for length, count in histogram.items())
    placements = []
    while pending:
        size, length, rank, remaining = map(abs, heapq.heappop(pending))
        for first_id, (count, offset, per_sequence) in patterns.take_whole(
            size, remaining
        ).items():
            placements.append(
                Placement(
                    length,
                    rank,
                    count * per_sequence,
                    length - size,
                    size,
                    first_id,
                    offset,
                    per_sequence,
                )
            )
            rank = rank + count * per_sequence
            remaining = remaining - count * per_sequence
        while remaining:
            used, first_id, count = patterns.pop_shortest(remaining)
            placements.append(
                Placement(
                    length,
                    rank,
                    count,
                    length - size,
                    capacity - used,
                    first_id,
                    used,
                    1,
                )
            )
            heapq.heappush(pending, (capacity - used - size, length, rank, count))
            rank, remaining = rank + count, remaining - count
    return placements


class _PatternHeap:
    """Min-heap of the sequences allocated so far, stored as (tokens per sequence, first sequence id, count)."""

    def __init__(self, capacity: int, max_sequences: int) -> None:
        self._capacity = capacity
        self._most = max_sequences
        self._opened = 0
        self._heap: list[tuple[int, int, int]] = []

    def pop_shortest(self, max_count: int) -> tuple[int, int, int]:
        used, first_id, count = heapq.heappop(self._heap)
        if count > max_count:
            heapq.heappush(self._heap, (used, first_id + max_count, count - max_count))
        return used, first_id, min(count, max_count)

    def take_whole(self, size: int, remaining: int) -> dict[int, tuple[int, int, int]]:
        """Place up to ``remaining`` pieces unsplit. Return {first id: (sequence count, offset, pieces per sequence)}."""
        assignments = {}
        while remaining:
            if self._heap and self._heap[0][0] + size <= self._capacity:
                count, added = self._heap[0][2], 1
                used, first_id, num_sequences = self.pop_shortest(remaining)
                _, offset, per_sequence = assignments.get(first_id, (count, used, 0))
                if num_sequences < count and per_sequence:
                    assignments[first_id + num_sequences] = (
                        count - num_sequences,
                        offset,
                        per_sequence,
                    )
            elif self._opened < self._most:
                used = 0
                first_id = self._opened
                offset = 0
                per_sequence = 0
                added = min(self._capacity // size, remaining)
                self._opened += (
                    num_sequences := min(remaining // added, self._most - self._opened)
                )
            else:
                break
            assignments[first_id] = num_sequences, offset, per_sequence + added
            heapq.heappush(self._heap, (used + added * size, first_id, num_sequences))
            remaining -= num_sequences * added
        return assignments


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text), append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns doc_id, start, length, doc_tokens and ids (encoded as little-endian unsigned 32-bit integers).
    Null or empty text yields only the end id, and long texts are not truncated. Rows are not deduplicated,
    and doc_id may be null. Other columns are ignored, and empty input returns no rows.
    """
    get_tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            yield _build_piece_batch(get_tokenizer(), batch, end_id, capacity)

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_tokenizer_input("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _build_piece_batch(
    tokenizer: Tokenizer, batch: pa.RecordBatch, end_id: int, capacity: int
) -> pa.RecordBatch:
    pieces = tokenizer.pieces(batch["text"], end_id, capacity)
    ids = unflatten_bytes(pieces.ids.view(np.uint8), pieces.borders * ID_BYTES).cast(
        pa.binary()
    )
    columns = [
        batch["doc_id"].take(pieces.owners),
        pieces.starts,
        np.diff(pieces.borders),
        pieces.text_tokens,
        ids,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, copies: int = 1, min_fill: float = MIN_FILL
) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, start, length, and any passthrough columns).

    Sequences hold at most ``capacity`` contiguous tokens and are numbered from 0. A piece that is split to
    meet ``min_fill`` is returned as multiple rows, each with its own start, length and ids. Duplicates of a
    piece never share a sequence, provided the piece occurs at most ``copies`` times.

    Pieces of equal length are ordered by doc_id (nulls first) and start, so results are deterministic; duplicate
    rows are each placed. Pieces with a null length are dropped, existing sequence_id and offset columns are
    replaced, and empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset").dropna(subset="length")
    indexed = written(
        pieces.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("row")
        )
    )
    sizes = indexed.select("row", "piece.doc_id", "piece.start", "piece.length")
    plans = _plan_lanes(
        dict(sizes.groupBy("length").count().collect()), capacity, min_fill, copies
    )
    piece = col("piece")
    fragment = piece.withField("start", piece.start + col("skipped")).withField(
        "length", col("size")
    )
    if "ids" in pieces.columns:
        fragment = fragment.withField(
            "ids", _slice_ids(piece.ids, col("skipped"), col("size"))
        )
    placed = indexed.join(written(_join_placements(sizes, plans)), "row")
    return placed.withColumn("piece", fragment).select(
        "piece.*", "sequence_id", "offset"
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Run :func:`split_into_pieces` and :func:`pack_pieces`, returning the checksum ids_crc32 instead of the token ids.

    To avoid storing or shuffling the corpus's token ids, the few documents that the plan splits are tokenized again.
    """

    def split_with_origin(df: DataFrame) -> DataFrame:
        pieces = split_into_pieces(df, tokenizer_file, end_id, capacity)
        return pieces.withColumn(
            "origin", struct("doc_id", "start", "length", crc32("ids").alias("crc"))
        )

    packed = written(pack_pieces(split_with_origin(documents).drop("ids"), capacity))
    unsplit = packed.filter("length = origin.length").withColumn(
        "ids_crc32", col("origin.crc")
    )
    fragments = written(packed.filter("length != origin.length"))
    split_docs = join_lookup(
        documents.select("doc_id", "text"),
        written(fragments.select("doc_id").distinct()),
        ["doc_id"],
        "semi",
    )
    retokenized = split_with_origin(split_docs).select("origin", "ids")
    crc = crc32(
        _slice_ids(col("ids"), col("start") - col("origin.start"), col("length"))
    )
    fragments = fragments.join(
        retokenized.dropDuplicates(["origin"]), "origin"
    ).withColumn("ids_crc32", crc)
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return unsplit.select(*columns).union(fragments.select(*columns))


def _slice_ids(ids: Column, offset: Column, size: Column) -> Column:
    return substring(ids, offset * ID_BYTES + 1, size * ID_BYTES)


def _plan_lanes(
    histogram: Mapping[int, int], capacity: int, min_fill: float, num_lanes: int
) -> list[list[Placement]]:
    """Assign ranks round-robin to lanes with disjoint sequences. Duplicates have adjacent ranks, so this separates them."""
    plans, num_sequences = [], 0
    for lane in range(num_lanes):
        lane_histogram = {
            length: len(range(lane, count, num_lanes))
            for length, count in histogram.items()
        }
        plan = plan_packing(lane_histogram, capacity, min_fill)
        plans.append(
            [
                step._replace(first_sequence=num_sequences + step.first_sequence)
                for step in plan
            ]
        )
        num_sequences += max(
            (step.first_sequence + step.pieces // step.per_sequence for step in plan),
            default=0,
        )
    return plans


def _join_placements(sizes: DataFrame, plans: list[list[Placement]]) -> DataFrame:
    """Join the per-lane plans back to the pieces by their rank among pieces of the same length."""
    names = ["lane", *Placement._fields]
    steps = [(lane, *step) for lane, plan in enumerate(plans) for step in plan]
    plan_table = pa.table(
        list(np.array(steps, np.int64).reshape(-1, len(names)).T), names
    )
    # Bin ranks for the range join so a piece matches two placements on average, however many exist for its length.
    bin_size = (
        sum(step.pieces for plan in plans for step in plan) // max(len(steps), 1) + 1
    )
    bins_expr = f"explode(sequence(first_rank DIV {bin_size}, (first_rank + pieces - 1) DIV {bin_size})) AS stretch"
    placements = sizes.sparkSession.createDataFrame(plan_table).selectExpr(
        "*", bins_expr
    )
    return (
        with_running_totals(
            sizes, ["doc_id", "start", "row"], {"number": lit(1)}, keys=["length"]
        )
        .selectExpr(
            "row",
            "length",
            f"(number - 1) % {len(plans)} AS lane",
            f"(number - 1) DIV {len(plans)} AS rank",
        )
        .selectExpr("*", f"rank DIV {bin_size} AS stretch")
        .join(placements, ["lane", "length", "stretch"])
        .withColumn("place", col("rank") - col("first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "row",
            "skipped",
            "size",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * size AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ids padded to ``capacity``, n_tokens, doc_ids and offsets.

    Null doc_id values are kept in doc_ids. Other columns are ignored, and empty input returns no rows.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(
            ids, lit(capacity * ID_BYTES), lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
