"""Tests for stored tables: overwrites, merges, which files get rewritten, and recovery from interrupted writes."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from orderlens.storage import files
from orderlens.storage.layout import PAGE_ROWS, POINT_LOOKUP_KEYS
from orderlens.storage.scratch import IterationCheckpointer, stage, staged
from orderlens.storage.table import StoredTable
from tests.comparing import assert_same_rows, list_data_files
from tests.marketplace import create_df
from tests.plans import count_scanned_rows

SCHEMA = "id long, month string, amount long"
ROWS = [
    (1, "01", 10),
    (2, "01", 20),
    (3, "02", 30),
    (4, None, 40),
    (5, "a/b=c", 50),
    (6, "03", 60),
]
UPSERT_ROWS = [(3, "01", 31), (4, "04", 41), (7, "04", 70)]
MERGED_ROWS = [*ROWS[:2], *ROWS[4:], *UPSERT_ROWS]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing partway through."""


def stop(*_):
    raise SimulatedJobFailure


LAYOUTS = {
    "partitioned": ("month",),
    "flat": (),
    "bucketed": (None, "id", 3),
    "indexed": ("month", "id", 2),
}


@pytest.fixture(params=LAYOUTS.values(), ids=LAYOUTS)
def table(request, spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "sales", *request.param).replace(
        create_df(spark, SCHEMA, ROWS)
    )


def test_replace_overwrites_rows_and_schema(spark, table):
    assert_same_rows(table.read().collect(), ROWS)
    table.replace(
        create_df(spark, "month string, note string, id string", [("09", "new", "x")])
    )
    assert table.read().columns == ["month", "note", "id"]
    assert_same_rows(table.read().collect(), [("09", "new", "x")])


def test_merge_upserts_across_partitions_and_is_idempotent(spark, table):
    for _ in range(2):
        table.merge(create_df(spark, SCHEMA, UPSERT_ROWS), ["id"])
        assert_same_rows(table.read().collect(), MERGED_ROWS)


def test_merge_deletes_rows_failing_keep_condition(spark, table):
    table.merge(
        create_df(spark, SCHEMA, [(*row[:2], 0) for row in ROWS]),
        ["id"],
        keep=col("amount") > 0,
    )
    assert table.read().isEmpty()


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "sales", partition_by="month").replace(
        create_df(spark, SCHEMA, ROWS)
    )
    files_before = list_data_files(table.path)
    table.merge(create_df(spark, SCHEMA, UPSERT_ROWS), ["id"])
    files_after = list_data_files(table.path)
    assert {path.parent.name for path in files_before & files_after} == {
        "month=03",
        "month=a%2Fb%3Dc",
    }
    assert {path.parent.name for path in files_after - files_before} == {
        "month=01",
        "month=04",
    }


def test_small_merge_writes_rows_once_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    df = spark.range(200).selectExpr("id", "string(id) AS month", "id AS amount")
    table = StoredTable(spark, str(tmp_path), "sales", key="month", buckets=16).replace(
        df
    )
    files_before = list_data_files(table.path)
    written_files = set()
    original_move = files.move_data_files

    def move_spy(spark, source, destination):
        written_files.update(
            path.name for path in list_data_files(urlparse(source).path)
        )
        original_move(spark, source, destination)

    monkeypatch.setattr(files, "move_data_files", move_spy)
    table.merge(create_df(spark, SCHEMA, [(7, "7", 0)]), ["month"])
    assert len(files_before & list_data_files(table.path)) == 15
    assert {
        path.name for path in list_data_files(table.path) - files_before
    } == written_files
    assert (
        table.read().count() == 200
        and table.read().filter("id = 7").first().amount == 0
    )


@pytest.mark.parametrize(
    "step",
    [
        (StoredTable, "_empty_pending_partitions"),
        (files, "move_data_files"),
        (StoredTable, "_finish"),
    ],
)
def test_interrupted_merge_is_readable_and_completes_later(
    spark, table, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(*step, stop)
        table.merge(create_df(spark, SCHEMA, UPSERT_ROWS), ["id"], batch_id=4)
    assert_same_rows(table.read().collect(), MERGED_ROWS)
    assert table.holds_batch(4)
    assert_same_rows(
        spark.read.schema(SCHEMA)
        .parquet(table.path)
        .select("id", "month", "amount")
        .collect(),
        MERGED_ROWS,
    )


def test_failed_replace_leaves_table_unchanged(spark, table):
    files_before = list_data_files(Path(table.path).parent)
    with pytest.raises(Exception, match="damaged"):
        table.replace(
            create_df(spark, SCHEMA, UPSERT_ROWS).filter(
                "assert_true(id < 7, 'damaged') IS NULL"
            )
        )
    assert list_data_files(Path(table.path).parent) == files_before
    assert_same_rows(table.read().collect(), ROWS)


@pytest.mark.parametrize(
    ("step", "expected"),
    [("_announce", ROWS), ("_publish", UPSERT_ROWS), ("_finish", UPSERT_ROWS)],
)
def test_replace_together_is_atomic_when_interrupted(
    spark, tmp_path, monkeypatch, step, expected
):
    tables = [
        StoredTable(spark, str(tmp_path), name, *LAYOUTS[name])
        for name in ("flat", "indexed")
    ]
    StoredTable.replace_together(tables, lambda name: create_df(spark, SCHEMA, ROWS))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(tables[1], step, stop)
        StoredTable.replace_together(
            tables, lambda name: create_df(spark, SCHEMA, UPSERT_ROWS)
        )
    for table in tables:
        assert_same_rows(table.read().collect(), expected)
    tables[1].merge(create_df(spark, SCHEMA, [(3, "09", 0)]), ["id"])
    assert_same_rows(
        tables[1].read().collect(),
        [(3, "09", 0), *(row for row in expected if row[0] != 3)],
    )


def test_live_query_reflects_writes_and_rejects_partially_written_table(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), "sales", key="id", buckets=2).replace(
        create_df(spark, SCHEMA, [])
    )
    query = table.live_query()
    assert spark.sql(query).collect() == []
    table.replace(create_df(spark, SCHEMA, ROWS))
    assert_same_rows(spark.sql(query).collect(), ROWS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(StoredTable, "_finish", stop)
        table.merge(create_df(spark, SCHEMA, UPSERT_ROWS), ["id"])
    with pytest.raises(Exception, match="being moved into sales"):
        spark.sql(query).collect()
    table.recover()
    assert_same_rows(spark.sql(query).collect(), MERGED_ROWS)


def test_live_query_planned_during_write_fails_even_after_write_completes(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), "sales", "month").replace(
        create_df(spark, SCHEMA, ROWS)
    )
    query = table.live_query()
    mid_write_dfs = []
    original_move = files.move_data_files

    def plan_query_then_move(*args):
        mid_write_dfs.append(spark.sql(query))
        original_move(*args)

    monkeypatch.setattr(files, "move_data_files", plan_query_then_move)
    table.merge(create_df(spark, SCHEMA, UPSERT_ROWS), ["id"])
    with pytest.raises(Exception, match="being moved into sales"):
        mid_write_dfs[0].collect()
    # A state change that moves no data files does not invalidate a planned query.
    post_write_df = spark.sql(query)
    table.register("listed_sales")
    assert_same_rows(post_write_df.collect(), MERGED_ROWS)
    # The state file path is resolved before the data path.
    with pytest.raises(Exception, match="PATH_NOT_FOUND.*state.json"):
        spark.sql(query.replace(str(tmp_path), str(tmp_path / "nowhere")))


def test_live_queries_never_mix_old_and_new_table_versions(
    spark, tmp_path, monkeypatch
):
    tables = [StoredTable(spark, str(tmp_path), name) for name in ("first", "second")]
    StoredTable.replace_together(tables, lambda name: create_df(spark, SCHEMA, ROWS))
    first_query, second_query = (table.live_query() for table in tables)
    monkeypatch.setattr(tables[1], "_publish", stop)
    with pytest.raises(SimulatedJobFailure):
        StoredTable.replace_together(
            tables, lambda name: create_df(spark, SCHEMA, UPSERT_ROWS)
        )
    assert_same_rows(spark.sql(first_query).collect(), UPSERT_ROWS)
    with pytest.raises(Exception, match="being moved into second"):
        spark.sql(second_query).collect()


def test_key_lookup_finds_rows_moved_across_partitions_by_merges(
    spark, table, monkeypatch
):
    monkeypatch.setattr("orderlens.storage.table.MERGES_PER_INDEX", 2)
    batches = (
        [(3, "07", 1), (None, "02", 2)],
        [(3, None, 3), (3, "02", 4)],
        [(7, "a/b=c", 5)],
    )
    for rows in batches:
        table.merge(create_df(spark, SCHEMA, rows), ["id"])
    small_keys_df = create_df(
        spark, "id long", [(1,), (3,), (3,), (7,), (None,), (99,)]
    )
    for keys_df in (
        small_keys_df,
        small_keys_df.union(spark.range(100, 101 + POINT_LOOKUP_KEYS)),
    ):
        assert_same_rows(
            table.find(keys_df).collect(),
            [ROWS[0], batches[0][1], *batches[1], *batches[2]],
        )
    assert table.find(small_keys_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "layout", [("month", "id"), (None, "id", 16)], ids=["by month", "by hash"]
)
def test_point_lookup_scans_at_most_one_page_per_key(spark, tmp_path, layout):
    df = spark.range(300_000).selectExpr(
        "md5(string(id)) AS id", "string(id % 12) AS month", "id AS amount"
    )
    table = StoredTable(spark, str(tmp_path), "sales", *layout).replace(df)
    actual_df = table.find(df.filter("amount < 40").select("id"))
    assert sorted(row.amount for row in actual_df.collect()) == list(range(40))
    assert count_scanned_rows(actual_df) <= 40 * PAGE_ROWS


def test_registered_catalog_table_reflects_writes(spark, table):
    table.register("followed_sales")
    assert spark.table("followed_sales").count() == len(ROWS)
    table.merge(create_df(spark, SCHEMA, UPSERT_ROWS), ["id"])
    assert_same_rows(spark.table("followed_sales").collect(), MERGED_ROWS)


def test_register_does_not_replace_managed_table_with_same_name(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        StoredTable(spark, str(tmp_path), "sales").replace(spark.range(1)).register(
            "someone_elses"
        )
    assert spark.table("someone_elses").count() == 3


def test_staged_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(
        urlparse(
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        ).path
    )
    retained_df = stage(spark.range(5))
    with staged(spark.range(5)) as temporary_df:
        paths = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (retained_df, temporary_df)
        ]
    assert all(path.is_relative_to(checkpoint_dir) for path in paths)
    assert [path.exists() for path in paths] == [True, False]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.stage(spark.range(5))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert (
        checkpointer.stage(first_df.filter("id > 1")).count() == 3
        and not first_file.exists()
    )
