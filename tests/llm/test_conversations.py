"""Tests for conversation repair against an exhaustive edit search. All chat turns here are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from orderlens.llm.conversation_repair import BYTES_PER_SLOT, repair_conversations
from orderlens.llm.turn_alignment import END, START, chain_routes, find_routes
from tests.llm.samples import CONFLICTING_COLUMNS, read_table_rows

GRAMMAR = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("s?(ua)*u?")


def find_min_cost_edits(
    turns: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Find the cheapest edits that give (role, text, fault) turns a valid role order, breaking ties by audit string."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, consumed, initials, repaired_turns = heapq.heappop(heap)
        if consumed == len(turns) and GRAMMAR.fullmatch(initials):
            return cost, audit, repaired_turns
        if not BEGINNING.fullmatch(initials) or (consumed, initials[-1:]) in visited:
            continue
        visited.add((consumed, initials[-1:]))
        edits = [(2, "I", 0, (role, "")) for role in ("user", "assistant")]
        for role, text, fault in turns[consumed : consumed + 1]:
            edits.append((3, "D", 1, None))
            if fault in (None, "truncated"):
                edits += [
                    (2 + bool(fault), "R", 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
                edits += [(int(bool(fault)), "K", 1, (role, text))] * bool(role)
        for edit_cost, edit, step, turn in edits:
            next_state = (
                (initials + turn[0][0], (*repaired_turns, turn))
                if turn
                else (initials, repaired_turns)
            )
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, consumed + step, *next_state)
            )


def repair_by_brute_force(
    rows: list[tuple], conv_ids=()
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected report and repaired turns for (conv_id, turn, role, text) rows."""
    conversations = {conv_id: [] for conv_id in conv_ids}
    report = []
    repaired_rows = []
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    for conv_id, conv_rows in sorted(conversations.items()):
        messages, turn_numbers, turns = (
            [row[2:] for row in sorted(conv_rows)],
            {row[1] for row in conv_rows if row[0]},
            [],
        )
        for position, (role, text) in enumerate(messages):
            last_char = text.strip(" \t\n\v\f\r")[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in messages[:position],
                "truncated": last_char not in ".!?",
            }
            turns.append((role, text, next(filter(checks.get, checks), None)))
        cost, audit, repaired_turns = find_min_cost_edits(turns)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(turn[2] == fault for turn in turns)
            for fault in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        report.append(
            (conv_id, gaps, *fault_counts, invalid_transitions, cost, audit, digest)
        )
        repaired_rows += [
            (conv_id, position, *turn) for position, turn in enumerate(repaired_turns)
        ]
    return report, repaired_rows


def parse_turns(symbols: str) -> list[tuple]:
    return [
        (s.lower(), "", "blank" if s == "-" else "truncated" if s.isupper() else None)
        for s in symbols
    ]


def create_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in [*CONFLICTING_COLUMNS, "number", "block", "audit", "fault"]
        ),
    )


def generate_random_rows(conv_id: int, count: int) -> list[tuple]:
    rng = random.Random(conv_id)
    roles = ["system", "user", "assistant", "agent", "User", " ", None]
    texts = [None, " \n", "Same.", "cut off", "Ok?\t"]
    return [
        (
            conv_id,
            rng.choice([position * 2] * 8 + [None, position]),
            rng.choice([("user", "assistant")[position % 2]] * 9 + roles),
            rng.choice([f"Turn {position}!"] * 7 + texts),
        )
        for position in range(count)
    ]


def assert_repaired(spark, rows, **options):
    repaired, (expected_report, expected_turns) = repair_conversations(
        create_turns_df(spark, rows), **options
    ), repair_by_brute_force(rows)
    assert sorted(repaired.report().collect()) == expected_report
    assert sorted(row[:4] for row in repaired.turns().collect()) == expected_turns
    return repaired


def test_find_routes_matches_brute_force_for_all_short_conversations():
    for symbols in (
        "".join(chars)
        for length in range(1, 5)
        for chars in product("suaoSUAO-", repeat=length)
    ):
        assert find_routes(symbols, True, True) == {
            (START, END): find_min_cost_edits(parse_turns(symbols))[:2]
        }, symbols


@pytest.mark.parametrize("seed", range(3))
def test_repair_is_independent_of_split_point(seed):
    rng = random.Random(seed)
    for _ in range(60):
        symbols = "".join(
            rng.choices(["ua"] * seed * 3 + list("suaoSUAO--"), k=rng.randrange(2, 50))
        )
        split_at = rng.randrange(1, len(symbols))
        expected = {(START, END): find_min_cost_edits(parse_turns(symbols))[:2]}
        assert find_routes(symbols, True, True) == expected
        assert (
            chain_routes(
                [
                    find_routes(symbols[:split_at], True, False),
                    find_routes(symbols[split_at:], False, True),
                ]
            )
            == expected
        )


def test_each_edit_type_matches_hand_computed_result(spark):
    messages = [
        ("system", "Be brief"),
        *[("user", "Hi!")] * 2,
        ("tool", "Hello."),
        ("assistant", " "),
        ("user", "Why?"),
    ]
    repaired = assert_repaired(
        spark, [(1, 2 * position, *turn) for position, turn in enumerate(messages)]
    )
    assert repaired.report().first()[:-1] == (1, 5, 1, 1, 1, 3, 11, "KKDRDKI")
    assert sorted(repaired.turns().drop("conv_id").collect()) == [
        (0, "system", "Be brief", "K", 0),
        (1, "user", "Hi!", "K", 2),
        (2, "assistant", "Hello.", "R", 6),
        (3, "user", "Why?", "K", 10),
        (4, "assistant", "", "I", None),
    ]


def test_repair_handles_edge_cases_and_empty_input(spark):
    edge_cases = [
        (None, 0, "user", "Lost."),
        (-1, None, None, None),
        (-2, None, "user", "é😀" * 300_000),
        (-3, 7, "s", "Hm."),
    ]
    assert_repaired(
        spark,
        [
            *edge_cases,
            *(
                row
                for conv_id in range(60)
                for row in generate_random_rows(conv_id, conv_id % 14)
            ),
        ],
    )
    empty_result = repair_conversations(create_turns_df(spark, []))
    assert empty_result.turns().collect() == empty_result.report().collect() == []
    assert (
        empty_result.report(create_turns_df(spark, edge_cases[:2] * 2)).collect()
        == repair_by_brute_force([], [-1])[0]
    )


def test_long_conversations_are_repaired_in_multilevel_blocks(spark):
    blank_rows = [(9, position, "user", "") for position in range(13)]
    assert_repaired(
        spark,
        [
            *generate_random_rows(1, 150),
            *generate_random_rows(2, 7),
            *generate_random_rows(3, 4),
            *blank_rows,
        ],
        block_turns=6,
    )


def test_long_texts_reduce_turns_per_block(spark):
    texts = [
        f"{turn}{'x' * size * BYTES_PER_SLOT}."
        for turn, size in enumerate([0, 3, 3, 0, 20, 0, 0, 9, 9, 1])
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate(zip("uauuaauaua", texts))
    ]
    blocks_df = assert_repaired(
        spark, [*rows, rows[4], (2, *rows[4][1:])], block_turns=12
    )._blocks
    sizes_by_block = [
        [len(turn.text) for turn in row.repaired]
        for row in blocks_df.filter("conv_id = 1").collect()
    ]
    assert len(sizes_by_block) == 5 and all(
        sum(sizes) - max(sizes, default=0) <= 12 * BYTES_PER_SLOT
        for sizes in sizes_by_block
    )


def test_order_of_tied_turns_with_long_common_prefix_is_independent_of_block_size(
    spark,
):
    turns_df = create_turns_df(
        spark,
        [
            (1, None, "user", f"{'é' * 300}{suffix}")
            for suffix in ("a.", "b", "c!", "a.", "d?")
        ],
    )
    single_block, multi_block = (
        repair_conversations(turns_df, block_turns).report().collect()
        for block_turns in (9, 3)
    )
    assert single_block == multi_block and (
        single_block[0].duplicate,
        single_block[0].truncated,
    ) == (1, 1)
    assert spark.conf.get("parquet.block.size", None) is None


def test_valid_sample_conversations_are_unchanged(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")]
    valid_rows = assert_repaired(spark, rows).report().filter("cost = 0").collect()
    assert valid_rows and all(set(row.audit) == {"K"} for row in valid_rows)
