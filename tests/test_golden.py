"""Golden tests: load five synthetic orders from CSV and compare the tables and views with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from orderlens.plans import load
from orderlens.warehouse import views
from orderlens.warehouse.star import open_star
from tests.comparing import assert_same_rows

CSV_EXPORTS = {
    "shop_orders_dataset.csv": """\
order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,\
order_estimated_delivery_date,order_approved_at,order_delivered_carrier_date,sales.channel
o1,c1,delivered,2017-11-01 10:00:00,2017-11-10 09:00:00,2017-11-10 00:00:00,,,app
o2,c2,delivered,2017-11-01 10:00:00,2017-11-10 11:00:00,2017-11-10 00:00:00,,,web
o3,c3,delivered,2017-12-31 23:30:00,bad,2018-01-15 00:00:00,,,web
o4,c1,canceled,2018-01-02 10:00:00,2018-01-02 09:00:00,2018-01-05 00:00:00,,,NA
o5,c9,delivered,,,,,,
""",
    "shop_order_items_dataset.csv": """\
order_id,order_item_id,product_id,seller_id,price,freight_value,gift
o1,1,p1,s1,100.00,10.00,yes
o1,3,p2,s1,50.00,5.00,
o2,1,p1,s2,20.00,,
o3,1,p3,s1,30.00,3.00,
o9,1,p1,s1,7.00,1.00,
""",
    "order_payments.csv": """\
order_id,payment_type,payment_installments,payment_value
o1,,1,65.00
o1,voucher,1,50.00
o1,credit_card,4,50.00
o2,boleto,1,20.00
""",
    "order_reviews.csv": """\
review_id,order_id,review_score,review_comment_message,review_creation_date,review_answer_timestamp
r1,o1,5,"said ""fine"",
then left",,
r2,o1,4,,,
r3,o2,1,,,
""",
    "customers.csv": """\
customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01037,são paulo,SP
c2,u2,13450,santa barbara d'oeste,SP
c3,u1,99999,rio de janeiro,RJ
""",
    "products.csv": """\
product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,cama_mesa_banho,250,,,
p2,pc_gamer,NaN,,,
p3,NA,0,,,
""",
    "sellers.csv": """\
seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,13840,mogi-guacu,SP
s2,01037,SAO PAULO,SP
""",
    "geolocation.csv": """\
geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state
01037,-23.0,-46.0,,SP
1037,-24.0,-47.0,são paulo,RJ
13450,-22.0,-47.0,b,MG
13450,-22.5,-47.5,a,SP
13450,40.0,10.0,a,SP
,0.0,0.0,x,XX
""",
    "product_category_name_translation.csv": """\
\ufeffproduct_category_name,product_category_name_english
cama_mesa_banho,bed_bath_table
""",
}

EXPECTED_TABLES = [
    (
        "dim_products",
        "product_id category product_weight_g",
        [("p1", "Bed Bath Table", 250), ("p2", "Pc Gamer", None), ("p3", "Unknown", 0)],
    ),
    (
        "dim_customers",
        "customer_id customer_zip_code_prefix customer_city",
        [
            ("c1", 1037, "São Paulo"),
            ("c2", 13450, "Santa Barbara D'Oeste"),
            ("c3", 99999, "Rio De Janeiro"),
        ],
    ),
    (
        "dim_sellers",
        "seller_id seller_city",
        [("s1", "Mogi-Guacu"), ("s2", "Sao Paulo")],
    ),
    (
        "dim_geography",
        "*",
        [(1037, -23.5, -46.5, "São Paulo", "SP"), (13450, -22.0, -47.0, "B", "MG")],
    ),
    (
        "fact_orders",
        "order_id total_items revenue freight total_value payment_value payment_installments payment_type review_score",
        [
            ("o1", 3, 150, 15, 165, 165, 4, "voucher", 4.5),
            ("o2", 1, 20, 0, 20, 20, 1, "boleto", 1.0),
            ("o3", 1, 30, 3, 33, *[None] * 4),
            ("o4", *[None] * 8),
            ("o5", *[None] * 8),
        ],
    ),
    (
        "fact_orders",
        "order_id delivery_days estimated_days delivery_delta delivered_late order_date order_month order_dow"
        " order_hour",
        [
            ("o1", 8, 8, 0, False, date(2017, 11, 1), "2017-11", "Wednesday", 10),
            ("o2", 9, 8, 1, True, date(2017, 11, 1), "2017-11", "Wednesday", 10),
            ("o3", None, 14, None, False, date(2017, 12, 31), "2017-12", "Sunday", 23),
            ("o4", -1, 2, -3, False, date(2018, 1, 2), "2018-01", "Tuesday", 10),
            ("o5", None, None, None, False, *[None] * 4),
        ],
    ),
    (
        "fact_orders",
        "order_id `sales.channel`",
        [("o1", "app"), ("o2", "web"), ("o3", "web"), ("o4", None), ("o5", None)],
    ),
    (
        "order_items_detail",
        "order_id order_item_id gift order_status order_month item_value",
        [
            ("o1", 1, "yes", "delivered", "2017-11", 110),
            ("o1", 3, None, "delivered", "2017-11", 55),
            ("o2", 1, None, "delivered", "2017-11", None),
            ("o3", 1, None, "delivered", "2017-12", 33),
            ("o9", 1, None, None, None, 8),
        ],
    ),
]

EXPECTED_VIEWS = {
    "v_monthly_revenue": [
        ("2017-11", 2, 170, 15, 185, 92.5, 2.75, 8.5),
        ("2017-12", 1, 30, 3, 33, 33, None, None),
        (None, 1, *[None] * 6),
    ],
    "v_revenue_by_state": [("SP", 2, 185, 2.75, 8.5), ("RJ", 1, 33, None, None)],
    "v_top_categories": [
        ("Bed Bath Table", 2, 120, 60),
        ("Pc Gamer", 1, 50, 50),
        ("Unknown", 1, 30, 30),
    ],
    "v_seller_performance": [
        ("s1", "Mogi-Guacu", "SP", 2, 180, 60),
        ("s2", "Sao Paulo", "SP", 1, 20, 20),
    ],
    "v_delivery_performance": [("2017-11", 2, 8.5, 8.0, 0.5, 1, 50.0)],
    "v_payment_methods": [
        ("voucher", 1, 165, 4),
        ("boleto", 1, 20, 1),
        (None, 2, None, None),
    ],
    "v_order_funnel": [("delivered", 4, 80.0), ("canceled", 1, 20.0)],
    "v_customer_geo": [("SP", -23.5, -46.5, 1, 165.0), ("SP", -22.0, -47.0, 1, 20.0)],
}


def write_exports(export_dir):
    for name, text in CSV_EXPORTS.items():
        (export_dir / name).write_text(text, encoding="utf-8")
    return str(export_dir)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def warehouse(spark, exports, tmp_path_factory):
    loaded_warehouse = load.load_all(
        spark, exports, str(tmp_path_factory.mktemp("warehouse"))
    )
    views.publish(loaded_warehouse, "golden")
    return loaded_warehouse


@pytest.mark.parametrize(("table", "columns", "expected"), EXPECTED_TABLES)
def test_tables_match_expected_rows(warehouse, table, columns, expected):
    actual = warehouse.table(table).read().select(*columns.split()).collect()
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.name)
def test_catalog_and_dataframe_views_match_expected_rows(spark, warehouse, view):
    for df in (
        spark.table(f"golden.{view.name}"),
        view.over(open_star(spark, warehouse.location)),
    ):
        assert_same_rows(
            df.collect(), EXPECTED_VIEWS[view.name], ordered=view.order_by is not None
        )


def test_report_counts_late_orders_of_any_status(spark, exports, warehouse):
    report = {
        (table, metric): value
        for table, metric, value in load.run_report(
            spark, exports, warehouse.location
        ).collect()
    }
    assert report["dim_products", "categories"] == 3
    assert report["dim_customers", "states"] == 2
    assert (report["geolocation", "rows"], report["dim_geography", "rows"]) == (6, 2)
    assert report["warehouse", "rows_loaded"] == 20
    assert report["fact_orders", "avg_delivery_days"] == pytest.approx(16 / 3)
    assert report["fact_orders", "late_pct"] == pytest.approx(100 / 3)


def test_missing_export_leaves_warehouse_unchanged(spark, warehouse, tmp_path):
    for name, text in CSV_EXPORTS.items():
        if name != "sellers.csv":
            (tmp_path / name).write_text(text.splitlines()[0], encoding="utf-8")
    with pytest.raises(FileNotFoundError, match="sellers"):
        load.load_all(spark, str(tmp_path), warehouse.location)
    assert warehouse.table("fact_orders").read().count() == 5
