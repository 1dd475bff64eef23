"""Test the column functions against their pure Python equivalents."""

from __future__ import annotations

import math
import random
import unicodedata
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from orderlens.functions import geo, measures, text, times
from tests.marketplace import create_df


def evaluate_expressions(spark, schema_ddl, rows, *expressions):
    results = create_df(spark, schema_ddl, rows).select(*expressions).collect()
    return [row[0] if len(expressions) == 1 else tuple(row) for row in results]


def test_title_case_matches_python_str_title(spark):
    alphabet = "abzABZ çÃéÔñß'-/_.,4º$\\\t\u0301\u00a0жЖǆ中🙂"
    rng = random.Random(0)
    names = [
        "",
        " ",
        "d'oeste",
        "4o",
        *("".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(3000)),
    ]
    actual = evaluate_expressions(
        spark, "name string", [(name,) for name in names], text.title_case("name")
    )
    assert actual == [name.title() for name in names]


def test_category_label_falls_back_to_source_name_then_unknown(spark):
    rows = [("children's_3d_games", "jogos"), (None, "pc_gamer"), (None, None)]
    labels = evaluate_expressions(
        spark,
        "english string, source string",
        rows,
        text.category_label("english", "source"),
    )
    assert labels == ["Children'S 3D Games", "Pc Gamer", "Unknown"]


def test_normalize_name_changes_only_case_accents_and_spaces(spark):
    names = [
        " SÃO  João ",
        unicodedata.normalize("NFD", "são joão"),
        "são-joão",
        "ø\tﬁ",
        "\u0301",
        None,
    ]
    keys = evaluate_expressions(
        spark, "name string", [(name,) for name in names], text.normalize_name("name")
    )
    assert keys == ["sao joao", "sao joao", "sao-joao", "ø\tﬁ", "", None]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = ["2017-10-15 00:30:00", "2016-02-29 23:59:59", "0001-01-01 00:00:00"]
    # Synthetic corrupt values.
    invalid = [
        "2018-02-29 10:00:00",
        "2018-01-01 24:00:00",
        "2018-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2018-01-01",
        "2018-1-1 1:00:00",
        "2018-01-01T10:00:00",
        "2018-01-01 10:00:00\n",
        "2018-01-01 10:00:00.5",
        "2018-01-01 10:00:00Z",
        "٢٠١٨-01-01 10:00:00",
        "",
        None,
    ]
    actual = evaluate_expressions(
        spark,
        "written string",
        [(value,) for value in valid + invalid],
        times.parse_time("written").cast("string"),
    )
    assert actual == valid + [None] * len(invalid)


def test_elapsed_days_and_date_parts_ignore_daylight_saving(spark):
    starts = [
        datetime(2017, 10, 14, 23, 30) + timedelta(minutes=30 * step)
        for step in range(5)
    ]
    starts += [
        datetime(2018, 2, 17, 23, 30),
        datetime(2017, 6, 30, 23, 59, 59),
        datetime(2017, 7, 1),
    ]
    rows = [
        (start, start + timedelta(days=days, seconds=seconds))
        for start in starts
        for days in (-1, 0, 9)
        for seconds in (-1, 0, 1)
    ]
    date_parts = [
        extract("start")
        for extract in (
            times.date_of,
            times.month_of,
            times.weekday_name,
            times.weekday_number,
            times.hour_of,
        )
    ]
    actual = evaluate_expressions(
        spark,
        "start timestamp_ntz, stop timestamp_ntz",
        rows,
        times.elapsed_days("start", "stop"),
        *date_parts,
    )
    assert actual == [
        (
            (stop - start).days,
            start.date(),
            f"{start:%Y-%m}",
            f"{start:%A}",
            start.isoweekday(),
            start.hour,
        )
        for start, stop in rows
    ]


def test_half_year_and_month_index(spark):
    rows = [("2017-06",), ("2017-07",), ("2018-01",), (None,)]
    actual = evaluate_expressions(
        spark,
        "month string",
        rows,
        times.half_year_of("month"),
        times.month_index("month") - 2017 * 12,
    )
    assert actual == [("2017-H1", 5), ("2017-H2", 6), ("2018-H1", 12), (None, None)]


def test_percentages_round_half_up(spark):
    pairs = [
        (part, whole)
        for whole in (*range(1, 90), 400, 2000)
        for part in range(whole + 1)
    ]
    actual = evaluate_expressions(
        spark,
        "part long, whole long",
        [*pairs, (1, 0)],
        measures.rounded_percent("part", "whole"),
    )
    assert actual == [
        (2000 * part + whole) // (2 * whole) / 10 for part, whole in pairs
    ] + [None]


def test_first_non_null_uses_sort_column_not_input_order(spark):
    df = create_df(
        spark, "kind string, line long", [("c", 9), (None, 1), ("b", 2), ("a", 5)]
    ).repartition(3)
    assert df.agg(measures.first_non_null("kind", "line")).first().kind == "b"
    assert (
        df.filter(col("line") == 1)
        .agg(measures.first_non_null("kind", "line"))
        .first()
        .kind
        is None
    )


def test_distance_km_handles_edge_cases(spark):
    rows = [
        (-23.5, -46.6, -23.5, -46.6),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (None, 1.0, 2.0, 3.0),
    ]
    actual = evaluate_expressions(
        spark,
        "a double, b double, c double, d double",
        rows,
        geo.distance_km("a", "b", "c", "d"),
    )
    assert actual == [
        0,
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        None,
    ]
