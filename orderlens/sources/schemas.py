"""Source schemas: the required columns of each export and the rules for casting them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from orderlens.functions import quoted
from orderlens.functions.measures import MONEY
from orderlens.functions.times import parse_time_sql

TIMESTAMP_TYPE = "timestamp_ntz"
LINE_NO = "line_no"

# Strings that spreadsheets and dataframe tools write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class ExportError(ValueError):
    """Raised when an export cannot be loaded. ``source`` holds the source name."""

    def __init__(self, source: str, reason: str) -> None:
        super().__init__(f"The export of {source} {reason}")
        self.source = source


class MissingExportError(ExportError, FileNotFoundError):
    """Raised when the data directory has no export for a source."""


@dataclass(frozen=True)
class Source:
    """Schema of one export. Columns not in ``required`` or ``optional`` pass through unchanged.

    In an ``ordered`` source, row order is significant and is stored in ``line_no``.
    """

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    ordered: bool = False
    other_names: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return {
            **self.required,
            **self.optional,
            **({LINE_NO: "bigint"} if self.ordered else {}),
        }

    @property
    def time_columns(self) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype == TIMESTAMP_TYPE]

    def check(self, columns: Collection[str], location: str) -> None:
        missing_columns = [name for name in self.required if name not in columns]
        if missing_columns:
            raise ExportError(
                self.name,
                f"lacks the columns {', '.join(missing_columns)} in {location}",
            )

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types. Unparseable values and NaN become null."""
        types = self.types
        return df.selectExpr(
            *(
                _cast_column_sql(quoted(name), dtype, types.get(name))
                for name, dtype in df.dtypes
            )
        )


def _cast_column_sql(column: str, actual_type: str, target_type: str | None) -> str:
    if (
        target_type is None
        or actual_type.startswith("struct")
        or actual_type == target_type != "double"
    ):
        return column
    cast_sql = f"try_cast({column} AS {target_type})"
    if target_type == "double":
        cast_sql = f"nanvl({cast_sql}, NULL)"
    elif (actual_type, target_type) == ("string", TIMESTAMP_TYPE):
        cast_sql = parse_time_sql(column)
    elif (actual_type, target_type) == ("string", "bigint"):
        # Tools that store missing values as NaN write the column's integers as floats, e.g. 3.0.
        cast_sql = rf"coalesce({cast_sql}, try_cast(regexp_extract({column}, r'\A(-?\d+)\.0+\z') AS bigint))"
    return f"{cast_sql} AS {column}"


def unless_missing(name: str, text: str | None = None) -> str:
    """Build SQL that converts null markers to null in column ``name``, or in the SQL expression ``text`` if given."""
    text = text or quoted(name)
    return f"if({text} IN {NULL_MARKERS}, NULL, {text}) AS {quoted(name)}"


_ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": TIMESTAMP_TYPE,
    "order_approved_at": TIMESTAMP_TYPE,
    "order_delivered_carrier_date": TIMESTAMP_TYPE,
    "order_delivered_customer_date": TIMESTAMP_TYPE,
    "order_estimated_delivery_date": TIMESTAMP_TYPE,
}

ORDERS = Source("orders", _ORDER_COLUMNS)
ORDER_ITEMS = Source(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "price": MONEY,
        "freight_value": MONEY,
    },
)
ORDER_PAYMENTS = Source(
    "order_payments",
    {
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": MONEY,
    },
    optional={"payment_sequential": "bigint"},
    ordered=True,
)
ORDER_REVIEWS = Source(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_message": "string",
        "review_creation_date": TIMESTAMP_TYPE,
        "review_answer_timestamp": TIMESTAMP_TYPE,
    },
)
CUSTOMERS = Source(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
)
PRODUCTS = Source(
    "products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    optional={"product_photos_qty": "bigint"},
)
SELLERS = Source(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
)
GEOLOCATION = Source(
    "geolocation",
    {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    ordered=True,
)
CATEGORY_TRANSLATION = Source(
    "category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
    other_names=("product_category_name_translation",),
)
ORDER_UPDATES = Source(
    "order_updates",
    {"update_id": "bigint", "exported_at": TIMESTAMP_TYPE, **_ORDER_COLUMNS},
)

WAREHOUSE_SOURCES = (
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)
_SOURCES_BY_NAME = {
    source.name: source for source in (*WAREHOUSE_SOURCES, ORDER_UPDATES)
}


def get_source(name: str) -> Source:
    if name not in _SOURCES_BY_NAME:
        raise KeyError(
            f"Unknown source {name!r}; choose from {', '.join(_SOURCES_BY_NAME)}"
        )
    return _SOURCES_BY_NAME[name]
