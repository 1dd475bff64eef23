"""Repair chat transcripts so each has an optional system turn followed by user/assistant turn pairs.

Spark sorts the turns, detects faults and applies the edits. The alignment in ``turn_alignment`` receives only
one symbol per turn. Long conversations are split into blocks, and the best route through each block is computed
for every possible start and end state. Routes are merged in a tree reduction over the conversation, and the best
choice is propagated back to the blocks, so the repair does not depend on block boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    left,
    length,
    lit,
    posexplode,
    replace,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_subtract,
    try_sum,
    unhex,
    upper,
    when,
)

from orderlens.llm.batches import split_batches_by_size, iter_rows
from orderlens.llm.corpus import null_to_empty, written
from orderlens.llm.turn_alignment import (
    DELETE,
    INSERT,
    KEEP,
    UNUSABLE_SYMBOL,
    Repair,
    Routes,
    chain_routes,
    find_routes,
    target,
)
from orderlens.operators.joins import join_lookup
from orderlens.operators.running import with_running_totals, with_neighbour
from orderlens.session import using_settings

BLOCK_TURNS = 256
# A turn uses one extra slot in its block per BYTES_PER_SLOT bytes, which caps a block at 8 MB plus one text.
BYTES_PER_SLOT = 32 << 10
SORT_PREFIX_CHARS = 256
BATCH_BYTES = 8 << 20
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SPACES = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_OPTIONS_SCHEMA = "array<struct<before: string, after: string, cost: long, audit: string, initials: string>>"
# By default, Spark buffers 128 aggregation groups and Parquet up to 10,000 rows, regardless of their size.
_WIDE_ROW_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2",
    "parquet.block.size": str(2 * BATCH_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


class RepairedConversations:
    """The result of :func:`repair_conversations`, stored as blocks of repaired turns."""

    def __init__(self, blocks: DataFrame) -> None:
        self._blocks = blocks

    def turns(self) -> DataFrame:
        """Return the repaired turns: conv_id, turn (zero-based), role, text, edit (K, R or I) and original_turn."""
        sizes = self._blocks.filter("NOT is_whole").select(
            "conv_id", "block", size("repaired").alias("size")
        )
        running_totals = with_running_totals(
            sizes, ["block"], {"end": col("size")}, keys=["conv_id"]
        )
        offsets = running_totals.selectExpr("conv_id", "block", "end - size AS first")
        return (
            self._blocks.join(offsets, ["conv_id", "block"], "left")
            .select("conv_id", "first", posexplode("repaired"))
            .selectExpr("conv_id", "coalesce(first, 0) + pos AS turn", "col.*")
        )

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, with zero counts for each conv_id in ``conversations`` that has no turns.

        Each row counts missing turn numbers (gaps), turns by fault type and invalid role transitions (illegal).
        It also includes the repair cost, the edit script (audit) and repaired_sha256, the digest of the repaired
        ``role:text`` lines. The digest must be computed sequentially, so the blocks of a long conversation
        stream through a single task that buffers only the edit script.
        """
        lines = array_join(
            transform("repaired", lambda turn: concat(turn.role, lit(":"), turn.text)),
            "\n",
        )
        single_block, multi_block = (
            self._blocks.filter(col("is_whole") == is_whole)
            for is_whole in (True, False)
        )
        digests = _compute_digests(
            multi_block.select(
                "conv_id",
                "block",
                "is_last",
                "audit",
                lines.cast("binary").alias("lines"),
            )
        )
        totals = multi_block.groupBy("conv_id").agg(
            *(try_sum(name).alias(name) for name in COUNT_COLUMNS)
        )
        report = single_block.select(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            sha2(lines, 256).alias("repaired_sha256"),
        )
        report = report.unionByName(totals.join(digests, "conv_id"))
        if conversations is None:
            return report
        missing_ids = (
            conversations.select("conv_id")
            .dropna()
            .distinct()
            .join(self._blocks, "conv_id", "left_anti")
        )
        zeros = (lit(0).cast("long") for _ in COUNT_COLUMNS)
        return report.union(
            missing_ids.select("conv_id", *zeros, lit(""), sha2(lit(""), 256))
        )


def repair_conversations(
    turns: DataFrame, block_turns: int = BLOCK_TURNS
) -> RepairedConversations:
    """Find the minimum-cost edits that make each conversation in ``turns`` (conv_id, turn, role, text) well formed.

    Faults are checked in order: blank (empty or only whitespace), duplicate (same role and text as an earlier
    turn), then truncated (does not end with ``.``, ``!`` or ``?``). Keeping a turn costs 0, relabeling it as user
    or assistant 2, deleting it 3 and inserting an empty turn 2. Blank and duplicate turns are always deleted, and
    retaining a truncated turn adds 1. Ties are broken by the lexicographically smallest edit script.
    ``block_turns``, the maximum number of turns collected into a block, doesn't affect the result.

    Turns are sorted by number (nulls first), then role and text, using a digest for long texts with the same prefix.
    Repeated rows count as duplicates. A null role or text is treated as empty. Long texts are not truncated, so
    fewer fit in a block. Rows with a null conv_id are dropped, extra columns are ignored, and empty input
    produces empty output.
    """
    if block_turns < 2:
        raise ValueError("Blocks must hold at least two turns")
    text_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    rows = turns.dropna(subset="conv_id").select(
        "conv_id", col("turn").cast("long"), *text_cols
    )
    slots = expr(
        f"least(1 + (octet_length(role) + octet_length(text)) DIV {BYTES_PER_SLOT}, {block_turns})"
    )
    rows = rows.withColumns(
        {"places": slots, "own": struct("turn", left("role", lit(1)).alias("initial"))}
    )
    sizes = rows.groupBy("conv_id").agg(F.sum("places").alias("size"))
    long_ids = written(sizes.filter(col("size") > block_turns).select("conv_id"))
    with using_settings(turns.sparkSession, _WIDE_ROW_CONF):
        if long_ids.isEmpty():
            return RepairedConversations(written(_repair_single_block(rows)))
        short_rows, long_rows = (
            join_lookup(rows, long_ids, ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        return RepairedConversations(
            written(
                _repair_single_block(short_rows).union(
                    _repair_multi_block(long_rows, block_turns)
                )
            )
        )


def _turn_sort_key() -> Column:
    """Build the turn sort key. Long texts use a prefix and digest because Spark samples sort keys to the driver."""
    prefix_and_digest = f"left(text, {SORT_PREFIX_CHARS}) || sha2(text, 256)"
    return expr(
        f"struct(turn, role, if(length(text) > {SORT_PREFIX_CHARS}, {prefix_and_digest}, text))"
    )


def _repair_single_block(turns: DataFrame) -> DataFrame:
    """Repair conversations that fit in one block."""
    numbered = with_neighbour(turns, "conv_id", _turn_sort_key(), "own", -1, None)
    first_seen = F.min("number").over(Window.partitionBy("conv_id", "role", "text"))
    blocks = _blocks(
        numbered.withColumns({"first_number": first_seen, "block": lit(0).cast("long")})
    )
    return _apply_routes(
        _with_options(blocks.withColumn("blocks", lit(1))).withColumn(
            "route", col("options")[0]
        )
    )


def _repair_multi_block(turns: DataFrame, block_turns: int) -> DataFrame:
    """Repair multi-block conversations. Each turn is assigned to the block of its first slot, so no block is empty."""
    totals = with_running_totals(
        turns,
        [_turn_sort_key()],
        {"number": lit(1), "taken": col("places")},
        ["conv_id"],
    )
    block = expr(f"(taken - places) DIV {block_turns}")
    digest = unhex(sha2("text", 256))
    numbered = written(totals.withColumns({"block": block, "digest": digest}))
    dup_keys = ["conv_id", "role", "digest"]
    previous_turns = numbered.selectExpr(
        "conv_id", "number + 1 AS number", "own AS neighbour"
    )
    first_seen = numbered.groupBy(*dup_keys).agg(F.min("number").alias("first_number"))
    joined = join_lookup(
        join_lookup(numbered, previous_turns, ["conv_id", "number"]),
        first_seen,
        dup_keys,
    )
    block_counts = written(
        numbered.groupBy("conv_id").agg((F.max("block") + 1).alias("blocks"))
    )
    blocks = written(
        _with_options(join_lookup(_blocks(joined), block_counts, ["conv_id"]))
    )
    return _apply_routes(
        _with_best_route(
            blocks, block_counts.agg(F.max("blocks")).first()[0], block_turns
        )
    )


def _blocks(numbered: DataFrame) -> DataFrame:
    """Aggregate each block into fault counts and a sorted ``turns`` array with an alignment symbol per turn."""
    last_char = right(rtrim("text", lit(_SPACES)), lit(1))
    fault = (
        when(col("last") == "", "blank")
        .when(col("number") > col("first_number"), "duplicate")
        .when(~col("last").isin(*_SENTENCE_ENDS), "truncated")
    )
    role_code = when(
        col("own.initial").isin("s", "u", "a"), col("own.initial")
    ).otherwise("o")
    symbol = when(isnull("fault"), role_code).when(
        col("fault") == "truncated", upper(role_code)
    )
    gap_size = greatest(try_subtract("own.turn", "neighbour.turn") - 1, lit(0))
    turn = struct(
        "number",
        "turn",
        "role",
        "text",
        symbol.otherwise(UNUSABLE_SYMBOL).alias("symbol"),
    )
    return (
        numbered.withColumn("last", last_char)
        .withColumn("fault", fault)
        .groupBy("conv_id", "block")
        .agg(
            try_sum(gap_size).alias("gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(
                ~concat("neighbour.initial", "own.initial").isin(
                    *_VALID_ROLE_TRANSITIONS
                )
            ).alias("illegal"),
            sort_array(collect_list(turn)).alias("turns"),
        )
    )


def _routes_to_options(routes: Routes) -> list[tuple]:
    """Convert routes to options sorted by edit script, so the parent level can compare them by index."""
    ordered = sorted(routes.items(), key=lambda route: route[1].audit)
    return [
        (*states, *repair, target(*states, len(repair.audit.replace(DELETE, ""))))
        for states, repair in ordered
    ]


def _with_options(blocks: DataFrame) -> DataFrame:
    @arrow_udf(_OPTIONS_SCHEMA)
    def compute_options(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_block_options = lru_cache(50_000)(
            lambda *args: _routes_to_options(find_routes(*args))
        )
        for columns in batches:
            yield _options_to_arrow(
                list(
                    map(get_block_options, *(column.to_pylist() for column in columns))
                )
            )

    is_first = col("block") == 0
    is_last = col("block") == col("blocks") - 1
    return blocks.withColumn(
        "options", compute_options(array_join("turns.symbol", ""), is_first, is_last)
    )


def _options_to_arrow(options: list[list[tuple]]) -> pa.Array:
    fields = {
        "before": pa.string(),
        "after": pa.string(),
        "cost": pa.int64(),
        "audit": pa.string(),
    }
    return pa.array(options, pa.list_(pa.struct({**fields, "initials": pa.string()})))


def _with_best_route(blocks: DataFrame, max_blocks: int, fan_in: int) -> DataFrame:
    """Add a ``route`` column with the option each block uses in its conversation's optimal repair.

    Each level merges ``fan_in`` blocks into a parent whose audit encodes each child's chosen option as a letter.
    """
    if max_blocks == 1:
        return blocks.withColumn("route", col("options")[0])

    def to_routes(options: list[dict]) -> Routes:
        return {
            (o["before"], o["after"]): Repair(o["cost"], chr(ord("a") + i))
            for i, o in enumerate(options)
        }

    @arrow_udf(_OPTIONS_SCHEMA)
    def merge(groups: pa.Array) -> pa.Array:
        return _options_to_arrow(
            [
                _routes_to_options(chain_routes(map(to_routes, group.as_py())))
                for group in groups
            ]
        )

    costs = transform(
        "options", lambda option: option.dropFields("audit", "initials")
    ).alias("options")
    parents = blocks.groupBy("conv_id", expr(f"block DIV {fan_in}").alias("group")).agg(
        sort_array(collect_list(struct("block", costs))).alias("members")
    )
    parents = written(
        parents.select(
            "conv_id",
            col("group").alias("block"),
            merge("members.options").alias("options"),
        )
    )
    choices = (
        _with_best_route(parents, -(-max_blocks // fan_in), fan_in)
        .select("conv_id", "block", posexplode(split("route.audit", "")))
        .selectExpr(
            "conv_id",
            f"block * {fan_in} + pos AS block",
            "ascii(col) - ascii('a') AS choice",
        )
    )
    return blocks.join(written(choices), ["conv_id", "block"]).withColumn(
        "route", expr("options[choice]")
    )


def _apply_routes(blocks: DataFrame) -> DataFrame:
    """Apply the edits in each block's route to its turns."""
    edit_script = col("route.audit")

    def apply_edit(edit: Column, index: Column) -> Column:
        input_pos, output_pos = (
            length(replace(left(edit_script, index), lit(op)))
            for op in (INSERT, DELETE)
        )
        turn = when(edit != INSERT, get("turns", input_pos))
        role = when(
            substr("route.initials", output_pos + 1, lit(1)) == "u", "user"
        ).otherwise("assistant")
        return struct(
            when(edit == KEEP, turn.role).otherwise(role).alias("role"),
            null_to_empty(turn.text).alias("text"),
            edit.alias("edit"),
            turn.turn.alias("original_turn"),
        )

    repaired = F.filter(
        transform(split(edit_script, ""), apply_edit), lambda turn: turn.edit != DELETE
    )
    report_cols = ["gaps", *FAULTS, "illegal", "route.cost", "route.audit"]
    block_flags = expr("blocks = 1 AS is_whole"), expr("block = blocks - 1 AS is_last")
    return blocks.select(
        "conv_id", "block", *block_flags, *report_cols, repaired.alias("repaired")
    )


def _compute_digests(blocks: DataFrame) -> DataFrame:
    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audits = []
        hasher = hashlib.sha256()
        separator = b""
        for batch in split_batches_by_size(batches, "lines", BATCH_BYTES):
            for i, (audit, lines, is_last) in enumerate(
                iter_rows([batch.select(["audit", "lines", "is_last"])])
            ):
                audits.append(audit)
                if lines:
                    hasher.update(separator + lines)
                    separator = b"\n"
                if is_last:
                    columns = [
                        batch["conv_id"].take([i]),
                        ["".join(audits)],
                        [hasher.hexdigest()],
                    ]
                    yield pa.record_batch(
                        columns, ["conv_id", "audit", "repaired_sha256"]
                    )
                    audits = []
                    hasher = hashlib.sha256()
                    separator = b""

    schema = blocks.select("conv_id", "audit", lit("").alias("repaired_sha256")).schema
    return (
        blocks.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInArrow(hash_blocks, schema)
    )
