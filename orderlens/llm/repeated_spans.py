"""Exact substring deduplication using sparse suffix arrays with hash-based comparisons.

Sorting one suffix per byte of the corpus is infeasible and unnecessary:

1. Each window of ``min_length`` bytes is anchored at its minimizer, the short substring with the
   lowest hash. Identical windows have the same anchor at the same offset, and adjacent windows usually
   share an anchor. If an anchor occurs only once, none of its windows can be a duplicate.
2. For each remaining anchor, the segment covered by its windows is shuffled to the anchor's shard.
3. Each shard sorts the suffixes that start at its anchors and the reversed prefixes that end there.
   Two windows are equal if and only if their longest common prefix (LCP) is long enough in both arrays.

Hot anchors are salted across shards. The first occurrence of each window in each salt bucket is then compared
in a second pass, partitioned by window hash. Periodic text has one anchor per period, at worst one per byte;
its segments are compared map-side with the bytes one period earlier and are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderlens.llm.batches import (
    as_lists,
    split_batches_by_size,
    unflatten_bytes,
    flatten_bytes,
    mix_hashes,
)
from orderlens.llm.corpus import (
    deduplicate_by_id,
    find_duplicate_keys,
    get_shuffle_partitions,
    encode_utf8,
    written,
    written_briefly,
)
from orderlens.llm.suffix_sort import sort_suffixes

BATCH_BYTES = 4 << 20
BLOCK_WINDOWS = 1 << 16
SHARD_SEGMENTS = 40_000
# Minimum number of anchors that must recur at a period to justify scanning the block for it.
PERIODIC_ANCHORS = 16

_SEGMENTS_SCHEMA = (
    "doc_id long, position int, lead int, key long, parts int, segment binary"
)
_FINDINGS_SCHEMA = "doc_id long, start int, end int, lead int, segment binary"


class _AnchorBlock(NamedTuple):
    """Anchor hashes, positions and segment bounds for one block, plus its periodic spans, which have no anchors."""

    keys: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    periodic_starts: np.ndarray
    periodic_ends: np.ndarray


def remove_repeated_spans(
    documents: DataFrame, min_length: int = 100, hot_anchor: int = 20_000
) -> DataFrame:
    """Remove every ``min_length``-byte window of ``documents`` (doc_id, text) that also occurs earlier.

    Earlier means in a document with a lower id, or at a lower offset in the same one. Matches may overlap
    but never cross documents. Returns doc_id, n_bytes, spans (start and end of each maximal removed range)
    and kept (the remaining UTF-8 bytes); a span may begin or end inside a character. Anchors with
    more than ``hot_anchor`` occurrences are salted across tasks, which does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id are dropped and
    the rest are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = deduplicate_by_id(documents).select(
        col("doc_id").cast("long"), encode_utf8("text").alias("data")
    )
    with written_briefly(_compute_anchor_keys(texts_df, min_length)) as anchors_df:
        duplicate_keys_df = find_duplicate_keys(
            anchors_df.select("doc_id", explode("keys").alias("key"))
        )
        num_salts = ceil(col("occurrences") / hot_anchor).cast("int")
        candidates_df = written(
            duplicate_keys_df.groupBy("doc_id").agg(
                collect_set(struct("key", num_salts.alias("parts"))).alias("anchors"),
                count("*").alias("segments"),
                count_if(num_salts > 1).alias("hot_segments"),
            )
        )
        periodic_df = written(
            anchors_df.select("doc_id", inline(arrays_zip("start", "end")))
        )
    num_segments, num_hot_segments = candidates_df.agg(
        F.sum("segments"), F.sum("hot_segments")
    ).first()
    segments_df = _extract_segments(
        texts_df.join(candidates_df, "doc_id").select("doc_id", "data", "anchors"),
        min_length,
    )
    findings_df = written(_compared(segments_df, num_segments or 0, min_length))
    duplicates_df = findings_df.filter("segment IS NULL")
    if num_hot_segments:
        unresolved_df = findings_df.filter("segment IS NOT NULL").selectExpr(
            "doc_id",
            "start + lead AS position",
            "lead",
            "xxhash64(segment) AS key",
            "1 AS parts",
            "segment",
        )
        duplicates_df = duplicates_df.union(
            written(_compared(unresolved_df, unresolved_df.count(), min_length))
        )
    spans_df = written(
        _collect_spans(duplicates_df.select(*periodic_df.columns).union(periodic_df))
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return texts_df.join(spans_df, "doc_id", "left").mapInArrow(_remove_spans, schema)


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect ``spans`` per document, first merging overlaps within each block to keep the arrays small."""
    block_window = Window.partitionBy("doc_id", "block").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("block", expr(f"start DIV {BLOCK_WINDOWS}"))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn(
            "run",
            count_if("opens").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("doc_id", "block", "run")
        .agg(expr("struct(int(min(start)) AS start, int(max(end)) AS end) AS span"))
        .groupBy("doc_id")
        .agg(collect_list("span").alias("spans"))
    )


def _anchor_length(min_length: int) -> int:
    return 1 << max(min_length // 3, 1).bit_length() - 1


def _find_anchors(data: np.ndarray, min_length: int) -> Iterator[_AnchorBlock]:
    anchor_length = _anchor_length(min_length)
    num_candidates = min_length - anchor_length + 1
    position_mask = np.uint64(0xFFFFFFFF)
    for block_start in range(0, len(data) - min_length + 1, BLOCK_WINDOWS):
        text = data[block_start : block_start + BLOCK_WINDOWS + min_length - 1]
        hashes, width = text.astype(np.uint64), 1
        while width < anchor_length:
            hashes = (
                hashes[:-width] * np.uint64(pow(0xD6E8FEB86659FD93, width, 2**64))
                + hashes[width:]
            )
            width *= 2
        hashes = mix_hashes(hashes)
        # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
        minimizers = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, num_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        boundaries = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        positions = (minimizers[boundaries[:-1]] & position_mask).astype(np.int64)
        keys, starts, ends = (
            hashes[positions].view(np.int64),
            boundaries[:-1],
            boundaries[1:] + min_length - 1,
        )
        periodic = _is_periodic(text, keys, positions, starts, ends)
        local_offsets = (
            *(arr[~periodic] for arr in (positions, starts, ends)),
            *_merge_adjacent_spans(starts[periodic], ends[periodic]),
        )
        yield _AnchorBlock(
            keys[~periodic], *(block_start + arr for arr in local_offsets)
        )


def _is_periodic(
    text: np.ndarray,
    keys: np.ndarray,
    positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return a mask of the segments that equal the bytes one period earlier. All their windows are duplicates."""
    mask = np.zeros(len(keys), bool)
    order = np.argsort(keys, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    if len(repeat_indices) >= PERIODIC_ANCHORS:
        recurrences = order[repeat_indices + 1]
        distances = np.diff(positions[order])[repeat_indices]
        periods, counts = np.unique(distances, return_counts=True)
        for period in periods[counts >= PERIODIC_ANCHORS]:
            candidates = recurrences[
                (distances == period) & (starts[recurrences] >= period)
            ]
            cum_mismatches = np.concatenate(
                [[0], np.cumsum(text[period:] != text[:-period])]
            )
            mask[candidates] = (
                cum_mismatches[starts[candidates] - period]
                == cum_mismatches[ends[candidates] - period]
            )
    return mask


def _merge_adjacent_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted in ascending order."""
    is_run_start, is_run_end = np.ones((2, len(starts)), bool)
    is_run_start[1:] = is_run_end[:-1] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[is_run_end]


def _split_text_bytes(batch: pa.RecordBatch) -> list[np.ndarray]:
    data, offsets = flatten_bytes(batch["data"])
    return np.split(data, offsets[1:-1])


def _compute_anchor_keys(texts_df: DataFrame, min_length: int) -> DataFrame:
    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", BATCH_BYTES):
            indexed_texts = enumerate(_split_text_bytes(batch))
            if blocks := [
                (row, *block)
                for row, data in indexed_texts
                for block in _find_anchors(data, min_length)
            ]:
                rows, anchor_keys, *_, starts, ends = zip(*blocks)
                columns = [
                    batch["doc_id"].take(list(rows)),
                    *map(as_lists, (anchor_keys, starts, ends)),
                ]
                yield pa.record_batch(columns, ["doc_id", "keys", "start", "end"])

    return texts_df.mapInArrow(
        compute_keys,
        "doc_id long, keys array<long>, start array<long>, end array<long>",
    )


def _extract_segments(texts_df: DataFrame, min_length: int) -> DataFrame:
    """Extract the segments around each document's ``anchors``; ``lead`` is the anchor's byte offset in its segment."""

    def extract_from_document(
        doc_id: int, data: np.ndarray, anchors: pa.StructArray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        candidate_keys, num_salts = (
            anchors.field(name).to_numpy() for name in ("key", "parts")
        )
        key_order = np.argsort(candidate_keys)
        for keys, positions, starts, ends, *_ in _find_anchors(data, min_length):
            key_indices = key_order[
                np.searchsorted(candidate_keys, keys, sorter=key_order)
                % len(candidate_keys)
            ]
            matched = np.flatnonzero(candidate_keys[key_indices] == keys)
            starts, lengths = starts[matched], (ends - starts)[matched]
            byte_indices = np.arange(lengths.sum()) + np.repeat(
                starts - np.cumsum(lengths) + lengths, lengths
            )
            leads = positions[matched] - starts
            ids = np.full(len(matched), doc_id)
            yield ids, positions[matched], leads, keys[matched], num_salts[
                key_indices[matched]
            ], lengths, data[byte_indices]

    def to_record_batch(blocks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, positions, leads, keys, num_salts, lengths, data = map(
            np.concatenate, zip(*blocks)
        )
        segments = unflatten_bytes(
            data, np.concatenate([[0], np.cumsum(lengths)])
        ).cast(pa.binary())
        columns = [
            ids,
            positions.astype(np.int32),
            leads.astype(np.int32),
            keys,
            num_salts,
            segments,
        ]
        return pa.record_batch(
            columns, ["doc_id", "position", "lead", "key", "parts", "segment"]
        )

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks, buffered_bytes = [], 0
        for batch in split_batches_by_size(batches, "data", BATCH_BYTES):
            for doc_id, data, anchors in zip(
                batch["doc_id"].to_pylist(), _split_text_bytes(batch), batch["anchors"]
            ):
                for block in extract_from_document(doc_id, data, anchors.values):
                    blocks.append(block)
                    if (
                        buffered_bytes := buffered_bytes + len(block[-1])
                    ) >= BATCH_BYTES:
                        yield to_record_batch(blocks)
                        blocks, buffered_bytes = [], 0
        if blocks:
            yield to_record_batch(blocks)

    return texts_df.mapInArrow(extract_from_batches, _SEGMENTS_SCHEMA)


def _compared(segments_df: DataFrame, num_segments: int, min_length: int) -> DataFrame:
    """Return duplicate spans, plus each hot-anchor window's first occurrence per salt bucket, with its bytes."""
    num_shards = max(
        math.ceil(num_segments / SHARD_SEGMENTS), get_shuffle_partitions(segments_df)
    )
    salt = pmod(F.hash("doc_id", "position"), "parts")
    sharded_df = segments_df.withColumn(
        "shard", pmod(xxhash64("key") % num_shards + salt, lit(num_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _compare_shard(shard, min_length), _FINDINGS_SCHEMA
    )


def _compare_shard(shard: pa.Table, min_length: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("key", "doc_id", "position")]
    ).combine_chunks()
    ids, positions, leads, keys, num_salts = (
        shard[name].to_numpy() for name in shard.column_names[:5]
    )
    encoded = shard["segment"].chunk(0).dictionary_encode()
    first_rows = np.unique(encoded.indices.to_numpy(), return_index=True)[1]
    data, offsets = flatten_bytes(encoded.dictionary)

    # All windows of a segment overlap at the anchor, so its duplicate windows form a single span.
    starts = positions - leads
    ends = starts + pc.binary_length(shard["segment"]).to_numpy()
    starts[first_rows], ends[first_rows] = np.iinfo(np.int32).max, 0
    unresolved = []
    for lead, repeated, first_seen in _classify_windows(
        data, offsets, leads[first_rows], keys[first_rows], min_length
    ):
        rows = first_rows[repeated]
        starts[rows], ends[rows] = positions[rows] - lead, np.maximum(
            ends[rows], positions[rows] - lead + min_length
        )
        if len(first_seen := first_seen[num_salts[first_rows[first_seen]] > 1]):
            rows = first_rows[first_seen]
            windows = sliding_window_view(data, min_length)[
                offsets[first_seen] + leads[rows] - lead
            ]
            windows = unflatten_bytes(
                windows.ravel(), np.arange(len(rows) + 1) * min_length
            ).cast(pa.binary())
            unresolved.append(
                _build_findings_table(
                    ids[rows], positions[rows] - lead, positions[rows], lead, windows
                )
            )
    rows = np.flatnonzero(ends)
    duplicates = _build_findings_table(
        ids[rows], starts[rows], ends[rows], 0, pa.nulls(len(rows), pa.binary())
    )
    return pa.concat_tables([duplicates, *unresolved])


def _build_findings_table(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, lead: int, windows: pa.Array
) -> pa.Table:
    leads = np.full(len(ids), lead, np.int32)
    return pa.table(
        {"doc_id": ids, "start": starts, "end": ends, "lead": leads, "segment": windows}
    )


def _classify_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    leads: np.ndarray,
    keys: np.ndarray,
    min_length: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each lead in ascending order, with the segment indices of its duplicate and first-seen windows.

    Segments must be sorted by key, then by position in the corpus.
    """
    anchors = offsets[:-1] + leads
    suffix_lengths = offsets[1:] - anchors
    forward = sort_suffixes(data, anchors, suffix_lengths, keys)
    backward = sort_suffixes(
        data[::-1], len(data) - anchors, leads.astype(np.int64), keys
    )

    def rank_prefixes(
        order: np.ndarray, lcp: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(lcp < prefix_length)
        return ranks

    for lead in range(leads.max() + 1):
        candidates = np.flatnonzero(
            (leads >= lead) & (suffix_lengths >= min_length - lead)
        )
        window_ids = (
            rank_prefixes(*backward, lead)[candidates] * (len(keys) + 1)
            + rank_prefixes(*forward, min_length - lead)[candidates]
        )
        is_first = np.zeros(len(candidates), bool)
        is_first[np.unique(window_ids, return_index=True)[1]] = True
        yield lead, candidates[~is_first], candidates[is_first]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        parent_rows, flat_spans = (
            pc.list_parent_indices(batch["spans"]).to_numpy(),
            batch["spans"].flatten(),
        )
        # Leave a one-byte gap after each text so that spans from adjacent documents are not merged.
        shifts = (offsets[:-1] + np.arange(len(batch)))[parent_rows]
        starts, ends = (
            np.sort(flat_spans.field(name).to_numpy() + shifts)
            for name in ("start", "end")
        )
        is_run_start, is_run_end = np.ones((2, len(starts)), bool)
        is_run_start[1:] = is_run_end[:-1] = starts[1:] > ends[:-1]
        starts, ends, parent_rows = (
            starts[is_run_start],
            ends[is_run_end],
            parent_rows[is_run_start],
        )

        boundaries = np.column_stack([starts - parent_rows, ends - parent_rows]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        retained = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        span_offsets = np.searchsorted(parent_rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        removed_before = np.concatenate([[0], np.cumsum(ends - starts)])[span_offsets]
        local_bounds = [
            (values - offsets[parent_rows] - parent_rows).astype(np.int32)
            for values in (starts, ends)
        ]
        spans = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(local_bounds, ["start", "end"])
        )
        retained = unflatten_bytes(retained, offsets - removed_before).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": retained,
            }
        )
