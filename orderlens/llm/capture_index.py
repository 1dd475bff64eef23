"""Build a globally sorted index of WARC captures using an external k-way merge.

The task that reads an archive sorts its captures into a run. The runs are then range-partitioned, and
each partition merges its slices of all runs with a loser tree. The sort key includes the page id, so
even the captures of a single hot URL can span as many partitions as needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from orderlens.llm.batches import iter_rows
from orderlens.llm.corpus import get_shuffle_partitions, written
from orderlens.llm.warc import (
    CAPTURE_SCHEMA,
    iter_archive_records,
    build_capture_batch,
    spread,
)

CAPTURES_PER_RANGE = 200_000
ORDER = ["url_key", "captured_at", "page_id"]

Item = TypeVar("Item")
_URL = re.compile(
    r"([^:/?#]+)://(?:[^/?#]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {("http", "80"), ("https", "443")}


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style sort key, such as ``org,example)/a?x=1``.

    Ignores case, scheme, user info, ``www``, default ports, the fragment and query parameter order.
    Input that isn't a URL is returned lowercased.
    """
    if not (url_match := _URL.fullmatch(url.lower())):
        return url.lower()
    scheme, host, port, path, query = url_match.groups()
    reversed_host = ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))
    port = f":{port}" if port and (scheme, port) not in _DEFAULT_PORTS else ""
    return f"{reversed_host}{port}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with one comparison per item per tree level. Ties are broken by run order.

    Each internal node stores the run that lost its comparison, so the winning run's next item is only
    compared with the losers on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]

    def precedes(i: int, j: int) -> bool:
        if heads[i] is sentinel or heads[j] is sentinel:
            return heads[j] is sentinel
        return not heads[j] < heads[i] if i < j else heads[i] < heads[j]

    num_runs = len(iterators)
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def index_captures(
    archives: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Return the captures in the given archives with their url_key and global index ``position``.

    Positions follow url_key, capture time and page_id, so a URL's captures have consecutive positions,
    oldest first. An empty URL has an empty key, and empty input produces empty output.
    """
    runs = written(
        spread(archives).mapInArrow(
            _read_sorted_runs, f"{CAPTURE_SCHEMA}, url_key string, place long"
        )
    )
    num_partitions = max(
        math.ceil(runs.count() / range_captures), get_shuffle_partitions(runs)
    )
    partitioned = runs.repartitionByRange(num_partitions, *ORDER)
    merged = written(
        partitioned.mapInArrow(_merge_range, f"{runs.schema.toDDL()}, part int")
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        merged.groupBy("part")
        .count()
        .select("part", F.sum("count").over(preceding_window).alias("first"))
    )
    position = coalesce("first", lit(0)) + col("place")
    return (
        merged.join(offsets, "part")
        .withColumn("position", position)
        .drop("part", "first", "place")
    )


def summarize_capture_histories(index: DataFrame) -> DataFrame:
    """Return the first index position, capture count, time range and distinct payload count per url_key.

    Pages without a URL are grouped under the empty key. An empty index produces no rows.
    """
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        count("*").alias("captures"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        count_distinct("payload_digest").alias("versions"),
    )


def _read_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (archive,) in iter_rows(batches):
        if captures := [capture for capture, _ in iter_archive_records(archive)]:
            run = build_capture_batch(
                captures,
                url_key=pa.array([url_key(capture.url) for capture in captures]),
            )
            yield run.sort_by([(name, "ascending") for name in ORDER]).append_column(
                "place", pa.array(range(len(run)))
            )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    # Shuffles don't preserve order. Sorting by "place" restores each run's order without comparing sort keys.
    slices = pa.Table.from_batches(batches).sort_by(
        [("archive", "ascending"), ("place", "ascending")]
    )
    keys = list(zip(*(slices[name].to_pylist() for name in ORDER), range(len(slices))))
    archive_ids = (
        slices["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    starts = np.flatnonzero(np.diff(archive_ids, prepend=-1)).tolist()
    indices = [
        key[-1]
        for key in loser_tree_merge(
            [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
        )
    ]
    merged = (
        slices.take(indices)
        .drop_columns("place")
        .append_column("place", pa.array(range(len(indices))))
    )
    partition_ids = pa.array(
        np.full(len(indices), TaskContext.get().partitionId(), np.int32)
    )
    yield from merged.append_column("part", partition_ids).to_batches()
