"""Tests for reading exports and file drops, using CSV round trips and Python's csv module as a reference."""

from __future__ import annotations

import csv
import gzip
import io
import random
from itertools import chain, product
from pathlib import Path

import pytest

from orderlens.plans.load import load_warehouse
from orderlens.quality.exports import profile_sources
from orderlens.quality.places import geolocation_outliers
from orderlens.session import run_concurrently
from orderlens.sources.catalog import Sources
from orderlens.sources.csv_check import inspect_csv_files
from orderlens.sources.csv_exports import read_export, write_export
from orderlens.sources.drops import parse_drop_records, read_drops
from orderlens.sources.schemas import (
    GEOLOCATION,
    NULL_MARKERS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    SELLERS,
    ExportError,
)
from orderlens.storage.layout import Layout
from orderlens.warehouse.facts import payment_totals
from tests.comparing import assert_same_rows
from tests.test_golden import write_exports

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def create_session_with_split_size(spark, split_size):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def exports(spark, odd_dir, tmp_path_factory):
    tables = Sources(spark, odd_dir)
    export_dir = str(tmp_path_factory.mktemp("exports"))
    run_concurrently(
        spark,
        lambda name: write_export(tables.raw(name).repartition(2), export_dir, name),
        tables,
    )
    return export_dir


def test_csv_round_trip_preserves_schema_and_rows(spark, odd_dir, exports):
    tables = Sources(spark, odd_dir)
    reloaded_tables = Sources(spark, exports)
    for name in tables:
        assert reloaded_tables[name].dtypes == tables[name].dtypes
        assert_same_rows(reloaded_tables[name].collect(), tables[name].collect())


def test_profile_counts_nulls_after_parsing(spark, odd_dir, exports):
    tables = {
        name: df.drop("line_no").toArrow()
        for name, df in Sources(spark, odd_dir).items()
    }
    expected = [
        (name, column, table.num_rows, table[column].null_count)
        for name, table in tables.items()
        for column in table.column_names
    ]
    assert_same_rows(profile_sources(spark, exports).collect(), expected)


def test_part_files_resolve_columns_by_their_own_header(spark, tmp_path):
    parts_dir = tmp_path / "sellers"
    parts_dir.mkdir()
    (parts_dir / "a.csv").write_text(
        f"\ufeff{SELLER_HEADER}s1,01037, vila ,SP\n", encoding="utf-8"
    )
    (parts_dir / "b.csv").write_bytes(
        b'seller_state,note,seller_city,seller_id,seller_zip_code_prefix\r\nNA,x,"a,\nb",s2,7.0\r\n'
    )
    (parts_dir / "c.csv.gz").write_bytes(
        gzip.compress(f'{SELLER_HEADER}s3,none,"c:\\",RJ\n'.encode())
    )
    (parts_dir / "d.csv").write_text("")
    actual = (
        Sources(spark, str(tmp_path))["sellers"]
        .select(*SELLERS.required, "note")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            ("s1", 1037, " vila ", "SP", None),
            ("s2", 7, "a,\nb", None, "x"),
            ("s3", None, "c:\\", "RJ", None),
        ],
    )


@pytest.mark.parametrize("note", ['"a ""b"", c"', '"two\nlines"'])
def test_large_files_split_on_record_boundaries_and_preserve_order(
    spark, tmp_path, note
):
    lines = (f"o{i % 7},type{i},1,1.00,{note}\n" for i in range(3000))
    (tmp_path / "order_payments.csv").write_text(
        ",".join(ORDER_PAYMENTS.required) + ",note\n" + "".join(lines)
    )
    payments = ORDER_PAYMENTS.typed(
        read_export(
            create_session_with_split_size(spark, "8k"), str(tmp_path), ORDER_PAYMENTS
        )
    )
    assert (payments.rdd.getNumPartitions() > 1) == ("\n" not in note)
    expected = [(f"o{i}", len(range(i, 3000, 7)), 1, f"type{i}") for i in range(7)]
    assert_same_rows(payment_totals(payments).collect(), expected)


def test_many_part_files_are_grouped_on_executors(spark, tmp_path):
    parts_dir = tmp_path / "many parts+1%" / "sellers"
    expected = []
    (parts_dir / "later").mkdir(parents=True)
    (parts_dir / "empty.csv").write_text("")
    (parts_dir / "_SUCCESS").write_text("done")
    for i in range(70):
        seller = dict(
            zip(
                SELLERS.required, (f"s{i}", str(i), "a,\nb" if i % 5 else 'a "b"', "SP")
            )
        )
        with open(
            parts_dir / ("later" if i % 7 else "") / f"[{i}].csv", "w", newline=""
        ) as part_file:
            writer = csv.DictWriter(
                part_file, sorted(seller, reverse=i % 2 == 0), lineterminator="\n"
            )
            writer.writeheader()
            writer.writerow(seller)
        expected.append(seller.values())
    assert_same_rows(
        read_export(spark, str(parts_dir.parent), SELLERS)
        .select(*SELLERS.required)
        .collect(),
        expected,
    )


def read_payments_in_splits(spark, export_dir, text, split_size="4k"):
    """Read ``text`` as a payments export with the given split size and return (order_id, note) rows in file order."""
    (export_dir / "order_payments.csv").write_bytes(text.encode())
    payments = read_export(
        create_session_with_split_size(spark, split_size),
        str(export_dir),
        ORDER_PAYMENTS,
    )
    return payments.orderBy("line_no").select("order_id", "note").collect()


@pytest.mark.parametrize("split", ["128m", "17"])
@pytest.mark.parametrize("lone_crs", [False, True])
@pytest.mark.parametrize("quoted_breaks", [False, True])
def test_record_boundaries_are_independent_of_split_size(
    spark, tmp_path, split, lone_crs, quoted_breaks
):
    notes = {
        "plain": "plain",
        '"a ""b"", c"': 'a "b", c',
        '5" disk': '5" disk',
        "": None,
    }
    if lone_crs:
        notes |= {"lone\rCR": "lone\rCR", '"\r"': "\r"}
    if quoted_breaks:
        notes |= {
            '"a\r\nb\n\n""c"",\n"': 'a\r\nb\n\n"c",\n',
            '"\no9,x,1,1,""y"""': '\no9,x,1,1,"y"',
            '6" disk': '6" disk',
        }
    text = ",".join(ORDER_PAYMENTS.required) + ",note\r\n"
    expected = []
    for i, (line_end, (raw_note, parsed_note)) in enumerate(
        product(["\n", "\r\n", "\n\n\r\n"], notes.items())
    ):
        text += f"o{i},card,1,1.00,{raw_note}{line_end}"
        expected.append((f"o{i}", parsed_note))
    whitespace_lines = ["   "] * quoted_breaks
    actual = read_payments_in_splits(
        spark, tmp_path, "\n".join([text, *whitespace_lines, "short,card"]), split
    )
    assert_same_rows(
        actual,
        [*expected, *((order_id, None) for order_id in [*whitespace_lines, "short"])],
        ordered=True,
    )


@pytest.mark.parametrize("name", ["plain", "a\rb", "a\nb", "a\r\nb"])
def test_single_and_multi_file_exports_parse_quoted_headers_identically(
    spark, tmp_path, name
):
    expected = [(f"x{i}", f"s{i}", "1", "vila", "SP") for i in range(65)]
    for num_parts in (1, 65 if "\n" not in name else 2):
        (parts_dir := tmp_path / str(num_parts) / "sellers").mkdir(parents=True)
        for part in range(num_parts):
            records = "".join(",".join(row) + "\n" for row in expected[part::num_parts])
            (parts_dir / f"{part}.csv").write_bytes(
                f'"{name}",{SELLER_HEADER}{records}'.encode()
            )
        actual_df = read_export(spark, str(parts_dir.parent), SELLERS)
        assert actual_df.columns == [name, *SELLERS.required]
        assert_same_rows(actual_df.collect(), expected)


def awkward_file(seed):
    """Return synthetic seller CSV text and its rows, with embedded commas, quotes, newlines and mixed line endings."""
    rng = random.Random(seed)
    tokens = rng.sample(
        ["\n", "\r\n", "\r", '"', '""', ",", "\\", " ", "x", "é😀", "#"], 4
    )
    fields = ("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(99))
    rows = [(f"{seed}-{i}", next(fields), next(fields), next(fields)) for i in range(6)]
    buffer = io.StringIO("\ufeff" * (seed % 2))
    buffer.read()
    for row in [SELLERS.required, *rows]:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        buffer.seek(buffer.tell() - 2)
        buffer.write(rng.choice(["\n", "\r\n", "\r\n\n"]))
        buffer.truncate()
    return buffer.getvalue(), [tuple(field or None for field in row) for row in rows]


def test_edge_case_csv_files_round_trip(spark, tmp_path):
    (tmp_path / "sellers").mkdir()
    texts, rows = zip(*map(awkward_file, range(300)))
    for i, text in enumerate(texts):
        (tmp_path / "sellers" / f"{i}.csv").write_bytes(text.encode())
    assert_same_rows(read_export(spark, str(tmp_path), SELLERS).collect(), chain(*rows))


def test_truncated_file_is_flagged_exactly_when_it_ends_inside_quotes(spark, tmp_path):
    expected = {}
    for seed in range(600):
        text = awkward_file(seed)[0]
        text = text[: random.Random(seed).randrange(len(SELLER_HEADER), len(text))]
        (tmp_path / f"{seed}.csv").write_bytes(text.encode())
        expected[f"{seed}.csv"] = text.count('"') % 2 == 1
    assert {
        Path(file.path).name: file.has_unclosed_quote
        for file in inspect_csv_files(spark, str(tmp_path))
    } == expected


def test_load_keeps_orders_appended_with_different_line_endings(spark, tmp_path):
    export_dir = write_exports(tmp_path)
    orders_path = Path(export_dir, "shop_orders_dataset.csv")
    orders_path.write_bytes(orders_path.read_bytes().replace(b"\n", b"\r\n", 2))
    assert dict(load_warehouse(spark, export_dir).collect())["fact_orders"] == 5


def test_load_parses_each_large_export_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderlens.sources.extract.STAGED_BYTES", 0)
    input_files, original_write = [], Layout.write

    def write_spy(layout, df, path):
        input_files.extend(path for path in df.inputFiles() if path.endswith(".csv"))
        original_write(layout, df, path)

    monkeypatch.setattr(Layout, "write", write_spy)
    load_warehouse(spark, write_exports(tmp_path))
    assert input_files and len(input_files) == len(set(input_files))


def test_csv_outliers_report_source_row_numbers(spark, tmp_path):
    points = ["1,-23.5,-46.6,a,SP"] * 3 + [
        "1,95.0,0.0,a,SP",
        ",0,0,a,SP",
        "1,-10.0,-46.6,a,SP",
    ]
    (tmp_path / "geolocation.csv").write_text(
        "\n".join([",".join(GEOLOCATION.required), *points])
    )
    outliers = geolocation_outliers(
        create_session_with_split_size(spark, "40"), str(tmp_path)
    ).select("line_no", "reason")
    assert outliers.dtypes[0] == ("line_no", "bigint")
    assert_same_rows(outliers.collect(), [(4, "out_of_range"), (6, "far")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_large_multiline_csv_is_never_split_inside_a_record(spark, tmp_path, line_end):
    # Synthetic notes that resemble records, headers or blank lines, plus one that exceeds the split size.
    header = [*ORDER_PAYMENTS.required, "note"]
    rng = random.Random(5)
    tokens = [
        "\n",
        "\n\n",
        "\r\n",
        '"',
        '""',
        ",",
        "\\",
        " x ",
        "é",
        "\no9,card,1,1.00,x\n",
        ",".join(header),
    ]
    notes = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(1500)]
    notes[700] = 'long "line"\n' * 1000
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(header)
    for i, note in enumerate(notes):
        writer.writerow(
            [f"o{i}", "two\nlines" if i % 9 == 0 else "card", 1, "1.00", note]
        )
        buffer.write(line_end * (i % 100 == 0))
    actual = read_payments_in_splits(
        spark, tmp_path, "\ufeff" + buffer.getvalue().removesuffix(line_end)
    )
    assert_same_rows(
        actual, [(f"o{i}", note or None) for i, note in enumerate(notes)], ordered=True
    )


def build_multiline_csv(note):
    return "\n".join(
        [
            ",".join(ORDER_PAYMENTS.required) + ",note",
            *['o1,card,1,1.00,"a\nb"'] * 900,
            f"o2,card,1,1.00,{note}",
        ]
    )


def test_large_file_with_stray_quote_is_read_completely(spark, tmp_path):
    actual = read_payments_in_splits(spark, tmp_path, build_multiline_csv('5" disk'))
    assert_same_rows(actual, [*[("o1", "a\nb")] * 900, ("o2", '5" disk')], ordered=True)


@pytest.mark.parametrize(
    ("note", "error"),
    [
        ('"swallows\no3,card,1,1.00,x', "never closed"),
        ('"swallows\no3,card,1,1.00,"x"', "never closed"),
        ('disk 5"\no3,card,1,1.00,"cut off', "never closed"),
        ('"swallows\no3,card,1,1.00,"and again\no4,card,1,1.00,"x"', "Unescaped quote"),
        ("a,b", "More fields"),
    ],
)
def test_rejects_malformed_csv_that_would_lose_data(spark, tmp_path, note, error):
    with pytest.raises(Exception, match=error):
        read_payments_in_splits(spark, tmp_path, build_multiline_csv(note))


@pytest.mark.parametrize(
    "record",
    ["s1,1,vila,,lost", 's1,1,"vila",,lost', 's1,1,"a,b",SP,lost', "s1,1,a,SP,"],
)
def test_rejects_extra_fields_even_after_empty_field(spark, tmp_path, record):
    (tmp_path / "sellers.csv").write_text(SELLER_HEADER + record)
    with pytest.raises(Exception, match="More fields"):
        read_export(spark, str(tmp_path), SELLERS).collect()


def test_quoted_field_does_not_affect_parsing_of_other_fields(spark, tmp_path):
    # Synthetic padded, missing and special-character fields, in both complete and short records.
    values = ["", " ", " a ", "NA", "#x", "a\\", "a\rb", "\t", "é😀", "'", "\x00"]
    tails = [fields for count in range(4) for fields in product(values, repeat=count)]
    lines = (
        ",".join([id_template.format(i), *tail])
        for i, tail in enumerate(tails)
        for id_template in ("{}", '"{}"')
    )
    (tmp_path / "sellers.csv").write_bytes((SELLER_HEADER + "\n".join(lines)).encode())
    expected = [
        (
            str(i),
            *(None if field in NULL_MARKERS else field for field in tail),
            *[None] * (3 - len(tail)),
        )
        for i, tail in enumerate(tails)
    ]
    assert_same_rows(read_export(spark, str(tmp_path), SELLERS).collect(), expected * 2)


def test_unknown_missing_and_incomplete_sources_fail(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city\ns1,vila\n")
    sources = Sources(spark, str(tmp_path))
    with pytest.raises(KeyError, match="Unknown source"):
        sources["wishlists"]
    with pytest.raises(FileNotFoundError, match="customers"):
        sources["customers"]
    with pytest.raises(ExportError, match="seller_zip_code_prefix, seller_state"):
        sources["sellers"]
    with pytest.raises(FileNotFoundError, match="needs Parquet"):
        sources.stream("sellers")


def test_drop_file_parsing_matches_python_csv_module(spark, odd_tables, tmp_path):
    # Synthetic review comment long enough to overflow the stack in a recursive regex match.
    long_comment_csv = (
        ",".join(ORDER_REVIEWS.required) + '\nr,o,1,"' + 'a""\n,' * 20_000 + '",,'
    )
    texts = {
        drop["file_name"]: drop["csv_text"] for drop in odd_tables["export_files"]
    } | {"order_reviews_9.csv": long_comment_csv}
    (tmp_path / "drops").mkdir()
    columns = ("review_id", "order_id", "review_comment_message")
    expected = []
    for name, text in texts.items():
        (tmp_path / "drops" / name).write_bytes(text.encode())
        header, *records = [
            *filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            )
        ] or [[]]
        if name.startswith("order_reviews") and set(header) >= set(
            ORDER_REVIEWS.required
        ):
            for position, record in enumerate(records, 1):
                fields = (record[header.index(column)] for column in columns)
                expected.append(
                    (
                        name,
                        position,
                        *(None if field in NULL_MARKERS else field for field in fields),
                    )
                )
    actual_df = parse_drop_records(
        read_drops(spark, str(tmp_path)), ORDER_REVIEWS
    ).select("file_name", "position", *columns)
    assert len(expected) > 20
    assert_same_rows(actual_df.collect(), expected)
