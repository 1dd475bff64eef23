"""Tests for approximate reports and what the SQL specifications can't cover: slices, query plans and the dashboard."""

import json
import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql.functions import floor

from orderlens.jobs import discover_jobs
from orderlens.reports import geography, page, products, sellers
from orderlens.sources.catalog import Sources
from orderlens.specs import with_dependencies
from orderlens.warehouse import views
from orderlens.warehouse.slices import Slice
from orderlens.warehouse.star import build_table
from orderlens.warehouse.store import FACTS, Warehouse
from tests.comparing import assert_same_rows, connect
from tests.marketplace import create_df


@pytest.fixture(params=["odd_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored_dir(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.load(partial(build_table, Sources(spark, odd_dir)))
    return warehouse.location


def run_reference_query(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(with_dependencies(query)).fetchall()


def is_approx_quantile(value, values, quantile, rank_error):
    at_or_below = sum(x <= value for x in values)
    at_or_above = sum(x >= value for x in values)
    return at_or_below >= (quantile - rank_error) * len(values) and at_or_above >= (
        1 - quantile - rank_error
    ) * len(values)


def test_approx_zip_centres_are_within_rank_error(spark, data_dir):
    query = """SELECT zip_code_prefix, list(lat), list(lng) FROM typed_points
        WHERE zip_code_prefix IS NOT NULL GROUP BY 1"""
    coords_by_zip = {
        zip_prefix: axes for zip_prefix, *axes in run_reference_query(data_dir, query)
    }
    actual = geography.approx_zip_centres(spark, data_dir).collect()
    assert {row.zip_code_prefix: row.points for row in actual} == {
        key: len(axes[0]) for key, axes in coords_by_zip.items()
    }
    for zip_prefix, _, *centre in actual:
        for value, axis in zip(centre, coords_by_zip[zip_prefix]):
            non_null_values = [x for x in axis if x is not None]
            assert (
                is_approx_quantile(value, non_null_values, 0.5, 0.01)
                if non_null_values
                else value is None
            )


def test_approx_heavy_products_finds_all_heavy_hitters(spark, data_dir):
    exact_counts = dict(
        run_reference_query(
            data_dir,
            "SELECT product_id, count() FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    actual = products.approx_heavy_products(spark, data_dir).collect()
    assert {row.product_id for row in actual} >= {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    }
    for product, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


@pytest.mark.parametrize("few_answers", [0, 1000], ids=["visiting", "copying"])
def test_prior_ratings_match_reference_with_either_strategy(spark, few_answers):
    rng = random.Random(9)
    sales = {
        (f"o{rng.randrange(40)}", f"s{rng.choice([0, 0, *range(9)])}")
        for _ in range(120)
    }
    sales |= {(order, f"s{seller}") for order in ("o0", "o1") for seller in range(30)}
    purchase_times = {f"o{order}": rng.randrange(30) for order in range(35)}
    review_keys = {
        (f"o{rng.choice([0, 1, rng.randrange(45)])}", rng.randrange(30))
        for _ in range(200)
    }
    reviews = [
        (*key, rng.choice([1, 2]), rng.randrange(2, 6)) for key in sorted(review_keys)
    ]

    def compute_expected_row(order, seller):
        prior_reviews = [
            review
            for review in reviews
            if (review[0], seller) in sales and review[1] < purchase_times[order]
        ]
        return (
            order,
            seller,
            sum(review[2] for review in prior_reviews),
            sum(review[3] for review in prior_reviews),
        )

    actual_df = sellers.compute_prior_ratings(
        create_df(spark, "order_id string, seller_id string", sorted(sales)),
        create_df(spark, "order_id string, time long", list(purchase_times.items())),
        create_df(
            spark, "order_id string, time long, reviews long, points long", reviews
        ),
        few_answers,
    )
    assert_same_rows(
        actual_df.collect(),
        [compute_expected_row(*sale) for sale in sales if sale[0] in purchase_times],
    )


@pytest.fixture(scope="module")
def page_content(spark, sample_dir):
    return json.loads(
        page.dashboard_page_data(spark, sample_dir, top_sellers=3).first().document
    )


@pytest.mark.parametrize(
    "only",
    [Slice(), Slice(["BA"]), Slice(["SP"], ["2018-H1"])],
    ids=["all", "state", "both"],
)
def test_dashboard_series_totals_match_views(spark, sample_dir, page_content, only):
    def assert_totals_match(chart, keys, measures, expected):
        sums = defaultdict(lambda: [0] * len(measures))
        for row in page_content["charts"][chart]["series"]:
            filters = {"state": only.states, "half_year": only.half_years}
            if all(
                values is None or row[name] in values
                for name, values in filters.items()
            ):
                key = tuple(row[name] for name in keys)
                sums[key] = [
                    total + row[name] for total, name in zip(sums[key], measures)
                ]
        expected = {
            row[: len(keys)]: pytest.approx(
                [float(value or 0) for value in row[len(keys) :]]
            )
            for row in expected.collect()
        }
        assert expected and sums == expected

    def query_view(name, *columns):
        return discover_jobs()[name](spark, sample_dir, only).select(*columns)

    assert_totals_match(
        "months",
        ["order_month"],
        ["orders", "revenue"],
        query_view("v_monthly_revenue", "order_month", "orders", "revenue"),
    )
    assert_totals_match(
        "statuses",
        ["order_status"],
        ["orders"],
        query_view("v_order_funnel", "order_status", "orders"),
    )
    assert_totals_match(
        "payments",
        ["payment_type"],
        ["orders", "paid"],
        query_view("v_payment_methods", "payment_type", "orders", "total_paid"),
    )
    assert_totals_match(
        "categories",
        ["category"],
        ["items_sold", "revenue"],
        query_view("v_top_categories", "category", "items_sold", "revenue"),
    )
    assert_totals_match(
        "activity",
        ["dow_number", "order_hour"],
        ["orders"],
        query_view("activity_heatmap", "dow_number", "order_hour", "orders"),
    )
    grid_cells = (
        query_view("v_customer_geo", "*")
        .filter("abs(lat) <= 90 AND abs(lng) <= 180")
        .groupBy(floor("lat"), floor("lng"))
    )
    assert_totals_match(
        "map",
        ["lat", "lng"],
        ["orders", "spend"],
        grid_cells.sum("orders", "total_value"),
    )

    slice_key = (
        not only.states,
        not only.half_years,
        *((values or [None])[0] for values in (only.states, only.half_years)),
    )
    seller_rows = [
        row
        for row in page_content["charts"]["sellers"]["series"]
        if tuple(row.values())[:4] == slice_key
    ]
    ranked_sellers = query_view(
        "v_seller_performance", "seller_id", "revenue"
    ).collect()
    expected = [
        (None, sum(row.revenue or 0 for row in ranked_sellers[3:])),
        *ranked_sellers[:3],
    ]
    assert_same_rows(
        [(row["seller_id"], float(row["revenue"])) for row in seller_rows],
        expected,
        ordered=True,
    )


def test_cross_filter_scans_each_fact_table_once(spark, stored_dir, capsys):
    discover_jobs()["state_cross_filter"](spark, stored_dir).explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Location")
    ]
    assert [sum(f"/{name}]" in line for line in scans) for name in FACTS] == [1, 1]


def test_dashboard_returns_valid_json_for_empty_input(spark, empty_dir):
    content = json.loads(page.dashboard_page_data(spark, empty_dir).first().document)
    assert not any(chart["series"] for chart in content["charts"].values())


def test_slice_filters_are_pushed_down_to_scans(spark, stored_dir, capsys):
    views.v_revenue_by_state(
        spark, stored_dir, Slice(["RJ", "MG"], ["2017-H2"])
    ).explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("PartitionFilters") and "2017-07" in line for line in plan_lines
    )
    pushed_filters = " ".join(
        line for line in plan_lines if line.startswith("PushedFilters")
    )
    assert (
        "EqualTo(order_status,delivered)" in pushed_filters
        and "In(customer_state, [MG,RJ])" in pushed_filters
    )
    assert not any(
        line.startswith("ReadSchema") and "payment_type" in line for line in plan_lines
    )


@pytest.mark.parametrize(
    ("arguments", "error"),
    [({"states": "SP"}, TypeError), ({"half_years": ["2017-Q1"]}, ValueError)],
)
def test_slice_rejects_invalid_arguments(arguments, error):
    with pytest.raises(error):
        Slice(**arguments)
