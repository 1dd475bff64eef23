"""Order- and item-level predictions: late delivery, delivery time, low review scores and freight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    lower,
    weekday,
    when,
)

from orderlens.models import DEFAULT_CUTOFF
from orderlens.models.fitting import (
    TRAINING_COLUMN,
    fit_linear,
    fit_logistic,
    split_train_test,
    with_target_encoding,
)
from orderlens.reports.shipping import with_distance
from orderlens.warehouse.facts import (
    LOW_SCORE,
    PAYMENTS,
    PURCHASED_AT_COL,
    REVIEWS,
    has_delivery_days,
    has_purchase_time,
    is_delivered,
)
from orderlens.warehouse.star import StarSchema, open_star


def _log_size(value: Column | str) -> Column:
    """Apply ``log1p``, clamping negative values from dirty rows to 0. Nulls are preserved."""
    value = col(value) if isinstance(value, str) else value
    return log1p(when(value < 0, 0).otherwise(value))


def _delivered_orders(star: StarSchema) -> DataFrame:
    """Return delivered orders with their labels and the attributes known at purchase time."""
    orders = star.orders(PAYMENTS).filter(is_delivered() & has_delivery_days())
    label_cols = ["delivery_days", "delivered_late"]
    purchase_cols = [
        "order_id",
        "customer_id",
        PURCHASED_AT_COL,
        "estimated_days",
        "payment_type",
    ]
    # Use the maximum distance: an order is complete only when its farthest shipment arrives.
    shipments = (
        star.sales().groupBy("order_id", "seller_id").agg(count("*").alias("units"))
    )
    return (
        with_distance(
            orders.select(*purchase_cols, *label_cols).join(
                shipments, "order_id", "left"
            ),
            star,
        )
        .groupBy(*purchase_cols, *label_cols, "customer_state")
        .agg(
            F.max("distance_km").alias("distance_km"),
            F.sum("units").alias("units"),
            bool_or(col("seller_state") != col("customer_state")).alias(
                "crosses_states"
            ),
        )
    )


def _purchase_features() -> dict[str, Column]:
    return {
        "promise": _log_size("estimated_days"),
        "distance": col("distance_km"),
        "log_distance": _log_size("distance_km"),
        "crosses_states": col("crosses_states"),
        "state": col("customer_state_level"),
        "units": _log_size("units"),
        # A boleto (bank slip) is paid days after the purchase, which delays order approval.
        "bank_slip": lower("payment_type") == "boleto",
        "before_weekend": weekday(col(PURCHASED_AT_COL).cast("date")).isin(4, 5),
    }


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery from purchase-time features."""
    orders = split_train_test(
        _delivered_orders(open_star(spark, data_dir)).dropna(subset="estimated_days"),
        cutoff,
    )
    is_late = col("delivered_late")
    orders = with_target_encoding(orders, "customer_state", is_late)
    probability = fit_logistic(orders, is_late, _purchase_features())
    return orders.filter(~col(TRAINING_COLUMN)).select(
        "order_id", is_late, probability.alias("late_probability")
    )


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict delivery days from purchase-time features, to support tighter delivery estimates.

    The model is fitted on a log scale so that a few months-long delays don't inflate typical predictions.
    """
    log_days = _log_size("delivery_days")
    orders = with_target_encoding(
        split_train_test(_delivered_orders(open_star(spark, data_dir)), cutoff),
        "customer_state",
        log_days,
    )
    days = expm1(
        least(
            greatest(fit_linear(orders, log_days, _purchase_features()), lit(0.0)),
            lit(15.0),
        )
    )
    return orders.filter(~col(TRAINING_COLUMN)).select(
        "order_id", "delivery_days", days.alias("predicted_days")
    )


def low_review_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a low review score after delivery, so support can reach out proactively."""
    star = open_star(spark, data_dir)
    order_totals = (
        star.sales()
        .groupBy("order_id")
        .agg(
            count("*").alias("units"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
            (F.min("seller_id") != F.max("seller_id")).alias("several_sellers"),
        )
    )
    is_low_review = (col("review_score") <= LOW_SCORE).alias("low_review")
    reviewed_orders = (
        star.orders(REVIEWS)
        .filter(is_delivered() & has_delivery_days() & col("review_score").isNotNull())
        .select(
            "order_id",
            PURCHASED_AT_COL,
            "delivery_days",
            "delivery_delta",
            "delivered_late",
            is_low_review,
        )
    )
    orders = split_train_test(
        reviewed_orders.join(order_totals, "order_id", "left"), cutoff
    )
    features = {
        "late": col("delivered_late"),
        "days_late": _log_size("delivery_delta"),
        "days_early": _log_size(-col("delivery_delta")),
        "days": _log_size("delivery_days"),
        "several_sellers": col("several_sellers"),
        **{name: _log_size(name) for name in ("units", "price", "freight")},
    }
    probability = fit_logistic(orders, col("low_review"), features)
    return orders.filter(~col(TRAINING_COLUMN)).select(
        "order_id", "low_review", probability.alias("low_probability")
    )


def freight_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict an item's freight cost from its size and route, for quoting and overcharge detection."""
    star = open_star(spark, data_dir)
    orders = (
        star.orders()
        .filter(has_purchase_time())
        .select("order_id", "customer_id", PURCHASED_AT_COL)
    )
    sales = (
        star.sales().dropna(subset="freight_value").distinct().join(orders, "order_id")
    )
    litres = (
        col("product_length_cm")
        * col("product_height_cm")
        * col("product_width_cm")
        / 1000
    )
    items = (
        with_distance(sales, star)
        .join(star.products(), "product_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "freight_value",
            PURCHASED_AT_COL,
            "price",
            "distance_km",
            "customer_state",
            (col("seller_state") != col("customer_state")).alias("crosses_states"),
            when(col("product_weight_g") > 0, col("product_weight_g") / 1000).alias(
                "kilos"
            ),
            litres.alias("litres"),
        )
    )
    freight = col("freight_value")
    distance = col("distance_km")
    items = with_target_encoding(
        split_train_test(items, cutoff), "customer_state", freight
    )
    features = {
        **{
            name: col(name)
            for name in ("kilos", "litres", "price", "distance_km", "crosses_states")
        },
        "kilo_km": col("kilos") * distance,
        "litre_km": col("litres") * distance,
        # When one factor of an interaction term is null, fall back to the other factor or the state.
        "kilos_unplaced": when(distance.isNull(), col("kilos")).otherwise(0),
        "km_unweighed": when(col("kilos").isNull(), distance).otherwise(0),
        "state_unplaced": when(
            distance.isNull(), col("customer_state_level")
        ).otherwise(0),
        "unplaced": distance.isNull(),
        "unweighed": col("kilos").isNull(),
    }
    prediction = greatest(fit_linear(items, freight, features), lit(0.0)).alias(
        "predicted_freight"
    )
    return items.filter(~col(TRAINING_COLUMN)).select(
        "order_id", "order_item_id", "freight_value", prediction
    )
