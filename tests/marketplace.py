"""Small raw tables for the tests. All IDs, locations, comments and corrupt values are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Row = dict[str, object]
Tables = Mapping[str, Sequence[Row]]

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
_ORDER_COLUMNS = " ".join(
    ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS)
)
_TYPES = {
    "": pa.string(),
    "int": pa.int64(),
    "real": pa.float64(),
    "money": pa.decimal128(18, 2),
    "time": pa.timestamp("us"),
}
COLUMNS = {
    "raw_orders": _ORDER_COLUMNS,
    "raw_order_items": "order_id order_item_id:int product_id seller_id shipping_limit_date price:money"
    " freight_value:money",
    "raw_order_payments": "line_no:int order_id payment_sequential:int payment_type payment_installments:int"
    " payment_value:money",
    "raw_order_reviews": "review_id order_id review_score:int review_comment_message review_creation_date"
    " review_answer_timestamp",
    "raw_customers": "customer_id customer_unique_id customer_zip_code_prefix:int customer_city customer_state",
    "raw_products": "product_id product_category_name product_photos_qty:int product_weight_g:real"
    " product_length_cm:real product_height_cm:real product_width_cm:real",
    "raw_sellers": "seller_id seller_zip_code_prefix:int seller_city seller_state",
    "raw_geolocation": "line_no:int geolocation_zip_code_prefix:int geolocation_lat:real geolocation_lng:real"
    " geolocation_city geolocation_state",
    "raw_category_translation": "product_category_name product_category_name_english",
    "raw_order_updates": f"update_id:int exported_at:time {_ORDER_COLUMNS}",
    "export_files": "file_name source_name csv_text",
}


def get_table_schema(table: str) -> pa.Schema:
    columns = (column.partition(":") for column in COLUMNS[table].split())
    return pa.schema([(name, _TYPES[type_name]) for name, _, type_name in columns])


def make_rows(table: str, *values: Sequence[object]) -> list[Row]:
    """Build rows from values for the table's leading columns; the remaining columns are null."""
    return [dict(zip(get_table_schema(table).names, row)) for row in values]


def append_part_file(data_dir: Path | str, table: str, rows: Sequence[Row]) -> None:
    """Append a Parquet part file to a table to simulate an incremental load."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), get_table_schema(table)),
        table_dir / f"part-{part_number}.parquet",
    )


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all raw tables; those missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in COLUMNS:
        append_part_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def money(amount: float) -> Decimal:
    return Decimal(f"{amount:.2f}")


_CITIES = (
    "são joão",
    "SAO  JOAO ",
    "sa\u0303o joa\u0303o",
    "d'oeste",
    "4o distrito",
    "vila-açu/sp",
    "  ",
    "1º de maio",
    None,
)
_STATES = ("SP", "SP", "SP", "RJ", "MG", "sp", "BA", None)
_INVALID_TIMESTAMPS = (
    "2018-02-30 10:00:00",
    "2017-05-06",
    "06/05/2017 10:00",
    "2017-05-06 24:00:00",
    " 2017-05-06 10:00:00",
    "?",
)
_COMMENTS = (None, None, "bom", 'disse "ok", e\nsaiu', "c:\\caixa\\", " 🙂 ", "BOM")
_BASE_TIMESTAMPS = (
    "2016-12-31 23:30:00",
    "2017-06-30 23:30:00",
    "2017-10-14 23:30:00",
    "2018-02-17 23:00:00",
    "2018-06-01 08:00:00",
)

# Zip prefix coordinates: a chain of nearby points, a duplicate point, both sides of the antimeridian,
# points near a pole, and an out-of-range latitude.
_COORDINATES = (
    *((-23.0 - 0.04 * step, -46.0) for step in range(6)),
    (-23.0, -46.0),
    (-23.5, -46.3),
    (-22.9, -43.2),
    (-3.1, -60.0),
    (-16.0, 179.99),
    (-16.0, -179.99),
    (89.99, 10.0),
    (89.99, -170.0),
    (-230.0, -46.0),
)


class _TestDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def sometimes_null(self, value: object) -> object:
        return None if self.random.random() < 0.06 else value

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Generate a nullable, skewed key: one hot key covers about a third of the rows and a few keys are orphans."""
        return self.sometimes_null(
            f"{prefix}{0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality + 2)}"
        )

    def amount(self) -> Decimal | None:
        return self.sometimes_null(
            money(self.pick(0, 10, 10, 25.5, -4, self.random.uniform(1, 300)))
        )

    def time_text(self, timestamp: datetime) -> str | None:
        return (
            self.pick(*_INVALID_TIMESTAMPS)
            if self.random.random() < 0.04
            else self.sometimes_null(str(timestamp))
        )

    def purchase_time(self) -> datetime:
        start = datetime.fromisoformat(self.pick(*_BASE_TIMESTAMPS))
        return start + timedelta(
            minutes=30 * self.random.randrange(6),
            seconds=self.pick(0, 0, 1),
            days=self.pick(0, 0, 3, 40),
        )

    def order(self, order_id: str, purchased_at: datetime) -> list[object]:
        status = self.pick(
            *["delivered"] * 14,
            "canceled",
            "shipped",
            "unavailable",
            "Delivered",
            "delivered ",
            None,
        )
        hour_offsets = (
            0,
            self.pick(-1, 0, 5),
            self.pick(2, 30, 70),
            self.pick(-1, 23, 24, 100, 240, 500),
        )
        timestamps = [purchased_at + timedelta(hours=offset) for offset in hour_offsets]
        estimated_delivery = datetime.combine(
            purchased_at.date() + timedelta(days=self.pick(-1, 4, 10, 11)),
            datetime.min.time(),
        )
        return [
            order_id,
            self.key("c", 60),
            status,
            *map(self.time_text, [*timestamps, estimated_delivery]),
        ]

    def drop(self, file_number: int) -> tuple[str, str, str]:
        column_generators = {
            "order_payments": {
                "order_id": lambda: self.key("o", 8),
                "payment_type": lambda: self.pick("boleto", "voucher", "NA", ""),
                "payment_installments": lambda: self.pick(1, "03", "2.0", "x", "n/a"),
                "payment_value": lambda: self.pick(self.amount(), "lots", "NaN"),
            },
            "order_reviews": {
                "review_id": lambda: self.key("r", 50),
                "order_id": lambda: self.key("o", 8),
                "review_score": lambda: self.pick(1, 5, "five", "null"),
                "review_comment_message": lambda: self.pick(
                    *_COMMENTS, "um\r\n\r\ndois", '"', "None"
                ),
                "review_creation_date": lambda: self.time_text(self.purchase_time()),
                "review_answer_timestamp": lambda: self.time_text(self.purchase_time()),
            },
            "customers": {
                "customer_id": lambda: self.pick(self.key("c", 70), "c-new", "<NA>"),
                "customer_unique_id": lambda: self.key("u", 20),
                "customer_zip_code_prefix": lambda: self.pick(
                    "01010", 1010, "sem cep", None
                ),
                "customer_city": lambda: self.pick(*_CITIES),
                "customer_state": lambda: self.pick(*_STATES),
            },
        }
        source = [*column_generators, "wishlists"][file_number % 4]
        fields = dict(
            column_generators.get(source, column_generators["customers"]),
            **self.pick({}, {"note, free": lambda: "a,b"}),
        )
        header = self.random.sample(list(fields), len(fields) - (file_number % 7 == 0))
        buffer = io.StringIO()
        line_ending = self.pick("\n", "\r\n")
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
        writer.writerow(header)
        for _ in range(self.pick(0, 3, 12, 12)):
            writer.writerow([fields[name]() for name in header])
            buffer.write(self.pick("", "", "", line_ending))
        content = self.pick("", "\ufeff", line_ending) + buffer.getvalue()
        name = f"{source}_{self.pick('1', '10', '2 +%')}_{file_number}.csv"
        return name, source, content.removesuffix(self.pick("", line_ending))


def generate_edge_case_tables(seed: int = 1) -> Tables:
    """Generate a small marketplace dataset that keeps its keys unique but is otherwise full of edge cases.

    It includes nulls and NaN throughout, duplicate rows, ties, hot keys, orphaned foreign keys, unparseable
    timestamps, and timestamps exactly on rule boundaries or in a daylight-saving gap.
    """
    generator = _TestDataGenerator(seed)
    pick = generator.pick
    maybe_null = generator.sometimes_null
    shuffled = lambda rows: generator.random.sample(rows, len(rows))
    zip_prefixes = [1000 + 10 * i for i in range(len(_COORDINATES))]
    purchase_times = {f"o{i}": generator.purchase_time() for i in range(150)}

    def generate_location() -> list[object]:
        return [
            maybe_null(pick(*zip_prefixes, zip_prefixes[0], 1005, 1, 5000, 2000)),
            pick(*_CITIES),
            pick(*_STATES),
        ]

    items = [
        [
            generator.key("o", 150) or "o0",
            i,
            pick(generator.key("p", 40), f"p{i % 40}"),
            generator.key("s", 8),
        ]
        + [
            generator.time_text(generator.purchase_time() + timedelta(hours=30)),
            generator.amount(),
            generator.amount(),
        ]
        for i in range(1, 420)
    ]
    reviews = []
    for _ in range(200):
        review_order_id = generator.key("o", 150)
        answered_at = purchase_times.get(
            review_order_id, purchase_times["o0"]
        ) + timedelta(days=pick(0, 3, 30, 30), seconds=pick(-1, 0, 0, 1))
        created_at = generator.time_text(answered_at)
        reviews.append(
            [
                generator.key("r", 150) or "r0",
                review_order_id,
                maybe_null(pick(0, 1, 2, 4, 5, 5)),
                pick(*_COMMENTS),
                created_at,
            ]
        )
        reviews[-1].append(generator.time_text(answered_at))
    points = [
        [zip_prefix, lat + lat_offset, lng, *generate_location()[1:]]
        for zip_prefix, (lat, lng) in zip(zip_prefixes, _COORDINATES)
        for lat_offset in (0, 0, 0, 0, -0.7)
    ]
    points += [
        [
            pick(1070, 2000, None),
            pick(None, math.nan),
            pick(None, -46.0, math.nan, 200.0),
            *generate_location()[1:],
        ]
        for _ in range(12)
    ]
    points += [
        [3000, -20.0 - i / 1000, -44.0 + i % 7 / 100, *generate_location()[1:]]
        for i in range(40)
    ]
    updates = [
        [
            i,
            datetime(2018, 9, 1)
            + timedelta(minutes=15 * generator.random.randrange(12)),
        ]
        + generator.order(generator.key("o", 170) or "o-new", generator.purchase_time())
        for i in range(70)
    ]
    payments = [
        [
            generator.key("o", 150),
            1,
            pick("boleto", "credit_card", "voucher", "Boleto", None),
            maybe_null(pick(0, 1, 4)),
            generator.amount(),
        ]
        for _ in range(220)
    ]
    categories = (
        "cama_mesa",
        "CAMA_MESA",
        "jogos_3d",
        "pc_gamer",
        "livros",
        "sem_nome",
        None,
    )
    tables = {
        "raw_orders": [
            generator.order(order_id, purchased_at)
            for order_id, purchased_at in purchase_times.items()
        ],
        "raw_order_items": shuffled(items + items[:15]),
        "raw_order_payments": shuffled(
            [[3 * i, *row] for i, row in enumerate(payments + payments[:10])]
        ),
        "raw_order_reviews": shuffled(reviews + reviews[:25]),
        "raw_customers": [["c0", "u0", zip_prefixes[0], "d'oeste", "SP"]]
        + [
            [f"c{i}", generator.key("u", 30), *generate_location()]
            for i in range(1, 60)
        ],
        "raw_products": [
            [
                f"p{i}",
                pick(*categories),
                1,
                *(pick(0.0, 20.0, 35.5, None, math.nan) for _ in range(4)),
            ]
            for i in range(40)
        ],
        "raw_sellers": [[f"s{i}", *generate_location()] for i in (*range(8), 20)],
        "raw_geolocation": shuffled(
            [[2 * i, *point] for i, point in enumerate(shuffled(points))]
        ),
        "raw_category_translation": [
            ["cama_mesa", "bed_table"],
            ["livros", "BED_TABLE"],
            ["jogos_3d", "children's_3d_games"],
            ["sem_nome", None],
        ],
        "raw_order_updates": shuffled(updates + updates[:8]),
        "export_files": [
            *map(generator.drop, range(1, 33)),
            ("customers_blank.csv", "customers", ""),
        ],
    }
    return {table: make_rows(table, *rows) for table, rows in tables.items()}
