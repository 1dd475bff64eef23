"""Full loads into an existing warehouse: invalid exports change nothing, and open sessions see successful reloads."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens.plans import load
from orderlens.quality.reconciliation import view_reconciliation
from orderlens.sources.schemas import ExportError
from orderlens.storage.table import IncompleteTableError
from orderlens.warehouse.store import Warehouse
from tests.comparing import assert_same_rows, list_data_files
from tests.running import started_ahead
from tests.test_golden import CSV_EXPORTS, EXPECTED_VIEWS

ORDERS = "shop_orders_dataset.csv"
ITEMS = "shop_order_items_dataset.csv"
TRANSLATION_FILE = "product_category_name_translation.csv"
HEADER_ONLY_EXPORTS = {name: text.splitlines()[0] for name, text in CSV_EXPORTS.items()}

# Deliberately corrupted test data: (source expected in the error, file overrides). None omits the file.
INVALID_EXPORT_CASES = {
    "absent": ("category_translation", {TRANSLATION_FILE: None}),
    "blank": ("customers", {"customers.csv": "\n"}),
    "column missing": (
        "order_items",
        {ITEMS: CSV_EXPORTS[ITEMS].replace("price", "cost")},
    ),
    "surplus at the end": (
        "sellers",
        {"sellers.csv": CSV_EXPORTS["sellers.csv"] + "s3,1,a,SP,x\n"},
    ),
    "surplus at the start": (
        "orders",
        {ORDERS: CSV_EXPORTS[ORDERS].replace("app", "app,x")},
    ),
    "surplus in an unused row": (
        "geolocation",
        {"geolocation.csv": CSV_EXPORTS["geolocation.csv"].replace("XX", "X,X")},
    ),
    "surplus in an unused export": (
        "order_payments",
        {
            ORDERS: HEADER_ONLY_EXPORTS[ORDERS],
            "order_payments.csv": CSV_EXPORTS["order_payments.csv"] + ",a,1,1,x",
        },
    ),
    "cut off": (
        "order_reviews",
        {"order_reviews.csv": CSV_EXPORTS["order_reviews.csv"] + 'r4,o2,1,"and th'},
    ),
    "quote open midway": (
        "products",
        {"products.csv": CSV_EXPORTS["products.csv"].replace("cama", '"cama')},
    ),
    "text after a quote": (
        "sellers",
        {"sellers.csv": CSV_EXPORTS["sellers.csv"].replace("SAO", '"SAO"')},
    ),
    "no Parquet": ("sellers", {"raw_sellers.parquet": "This is no Parquet file."}),
}


def write_exports_with_overrides(
    export_dir: Path, overrides: dict[str, str | None]
) -> str:
    export_dir.mkdir(exist_ok=True)
    for name, text in (CSV_EXPORTS | overrides).items():
        if text is not None:
            (export_dir / name).write_text(text, encoding="utf-8")
    return str(export_dir)


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    export_dir = write_exports_with_overrides(tmp_path_factory.mktemp("sound"), {})
    return load.load_all(
        spark, export_dir, str(tmp_path_factory.mktemp("a warehouse"))
    ).location


@pytest.fixture(scope="module")
def refusals(request, spark, location, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("faulty")
    files_before = list_data_files(location)

    def attempt_load(fault):
        load.load_all(
            spark,
            write_exports_with_overrides(
                base_dir / fault, INVALID_EXPORT_CASES[fault][1]
            ),
            location,
            partitioned=False,
        )

    with started_ahead(
        request, attempt_load, test_a_fault_is_named_and_changes_no_table
    ) as futures:
        yield {
            case: future.exception() for case, future in futures.items()
        }, files_before


@pytest.mark.parametrize("fault", INVALID_EXPORT_CASES)
def test_a_fault_is_named_and_changes_no_table(refusals, location, fault):
    errors, files_before = refusals
    assert (
        isinstance(errors[fault,], ExportError)
        and errors[fault,].source == INVALID_EXPORT_CASES[fault][0]
    )
    assert list_data_files(location) == files_before


def test_scheduled_load_reports_invalid_source_and_stored_row_counts(
    spark, location, tmp_path
):
    export_dir = write_exports_with_overrides(
        tmp_path, INVALID_EXPORT_CASES["cut off"][1]
    )
    actual = (
        load.scheduled_load(spark, export_dir, location)
        .filter("delivered_rows IS NOT NULL")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            ("fact_orders", "order_reviews", 5, 4),
            ("order_items_detail", "order_reviews", 5, 4),
        ],
    )
    with pytest.raises(ExportError, match="never closed"):
        load.scheduled_load(spark, export_dir)


def test_large_load_validates_small_exports_before_building_tables(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: repeat the geolocation rows so that the sellers export is small by comparison.
    geo_lines = CSV_EXPORTS["geolocation.csv"].splitlines(keepends=True)
    overrides = INVALID_EXPORT_CASES["surplus at the end"][1] | {
        "geolocation.csv": "".join(geo_lines + geo_lines[1:] * 200)
    }
    monkeypatch.setattr("orderlens.sources.extract.STAGED_BYTES", 10_000)
    monkeypatch.setattr(
        load, "build_table", lambda sources, name: pytest.fail(f"{name} was built")
    )
    with pytest.raises(ExportError, match="sellers is damaged.*More fields"):
        load.load_all(
            spark,
            write_exports_with_overrides(tmp_path / "exports", overrides),
            str(tmp_path / "warehouse"),
        )


def test_load_writes_only_tables_and_uses_zstd_compression(location):
    assert not list(Path(location, "_state").rglob("*.parquet"))
    part_files = Path(location, "fact_orders").rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in part_files
    } == {"ZSTD"}


def test_single_table_load_preserves_existing_rows_on_malformed_export(
    spark, location, tmp_path
):
    with pytest.raises(ExportError, match="sellers is damaged.*More fields"):
        load.dim_sellers(
            spark,
            write_exports_with_overrides(
                tmp_path, INVALID_EXPORT_CASES["surplus at the end"][1]
            ),
            location,
        )
    assert spark.read.parquet(f"{location}/dim_sellers").count() == 2


def test_run_report_does_not_require_exports(spark, location, tmp_path):
    report = (
        load.run_report(spark, str(tmp_path), location)
        .filter("metric = 'rows'")
        .drop("metric")
        .collect()
    )
    expected = {
        "orders": 5,
        "order_payments": 4,
        "order_reviews": 3,
        "geolocation": 6,
        "category_translation": 1,
    }
    assert len(report) == 15 and dict(report).items() >= expected.items()


def test_view_totals_match_reconciliation_included_rows(spark, location):
    reader = spark.newSession()
    Warehouse(reader, location).open()
    view_totals = load.compute_view_totals(reader).groupBy("view_name").sum("counted")
    included_counts = (
        view_reconciliation(spark, location)
        .filter("outcome = 'included'")
        .select("view_name", "fact_rows")
    )
    # The seller view counts orders, and two of its four items belong to the same order.
    assert dict(included_counts.collect()) == dict(view_totals.collect()) | {
        "v_seller_performance": 4
    }


def test_open_session_sees_reloads_with_different_size_layout_and_optional_columns(
    spark, tmp_path
):
    reader = spark.newSession()
    location = str(tmp_path / "warehouse")
    with pytest.raises(IncompleteTableError):
        Warehouse(reader, location).open()
    load.load_all(
        spark,
        write_exports_with_overrides(tmp_path / "empty", HEADER_ONLY_EXPORTS),
        location,
    )
    Warehouse(reader, location).open()
    assert (
        reader.table("v_customer_geo").collect()
        == reader.table("fact_orders").collect()
        == []
    )

    load.load_all(
        spark, write_exports_with_overrides(tmp_path / "sound", {}), location, buckets=2
    )
    for name in ("v_monthly_revenue", "v_top_categories", "v_customer_geo"):
        assert_same_rows(reader.table(name).collect(), EXPECTED_VIEWS[name])
    assert (
        reader.table("fact_orders").dtypes
        == Warehouse(spark, location).table("fact_orders").read().dtypes
    )

    one_order_without_channel = "\n".join(
        line.rpartition(",")[0] for line in CSV_EXPORTS[ORDERS].splitlines()[:2]
    )
    load.load_all(
        spark,
        write_exports_with_overrides(
            tmp_path / "fewer", {ORDERS: one_order_without_channel}
        ),
        location,
        False,
    )
    assert_same_rows(
        reader.table("v_order_funnel").collect(), [("delivered", 1, 100.0)]
    )


def test_reload_prefers_newer_exports_and_falls_back_to_originals(spark, tmp_path):
    export_dir = write_exports_with_overrides(tmp_path / "sound", {})
    newer_dir = tmp_path / "newer"
    newer_dir.mkdir()
    with pytest.raises(FileNotFoundError, match="holds no export"):
        load.load_all(spark, export_dir, newer=str(newer_dir))
    (newer_dir / "orders.csv").write_text(
        "\n".join(CSV_EXPORTS[ORDERS].splitlines()[:2]), encoding="utf-8"
    )
    spark.read.csv(f"{export_dir}/sellers.csv", header=True).limit(1).write.parquet(
        f"{newer_dir}/raw_sellers.parquet"
    )
    counts = dict(
        load.count_table_rows(
            load.load_all(spark, export_dir, newer=str(newer_dir)).read_all()
        ).collect()
    )
    assert (
        counts.items()
        >= {"fact_orders": 1, "dim_sellers": 1, "order_items_detail": 5}.items()
    )
