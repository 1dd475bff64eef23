"""Linear and logistic regression with handling for missing values, outliers and insufficient training data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    struct,
    when,
)

from orderlens.operators.joins import join_lookup
from orderlens.storage.scratch import stage
from orderlens.warehouse.facts import PURCHASED_AT_COL

TRAINING_COLUMN = "is_training"

# Floating-point sums vary in their last bits between runs, so fitted values are rounded for reproducibility.
_SIGNIFICANT_DIGITS = 7

# Minimal L2 regularization to keep the fit well defined under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-5

# Target encoding smoothing: at this row count, the group mean and the global mean have equal weight.
_PRIOR_ROWS = 50


def split_train_test(df: DataFrame, cutoff: str) -> DataFrame:
    """Flag purchases before ``cutoff`` as training rows, and stage all rows for reuse in later passes."""
    return stage(
        df.withColumn(
            TRAINING_COLUMN, col(PURCHASED_AT_COL) < lit(cutoff).cast("timestamp_ntz")
        )
    )


def with_target_encoding(df: DataFrame, group_col: str, label: Column) -> DataFrame:
    """Add ``<group_col>_level``: the group's mean training label, smoothed towards the global mean for small groups."""
    train_df = df.filter(TRAINING_COLUMN)
    global_mean = _round_significant(
        train_df.agg(avg(label.cast("double"))).first()[0] or 0.0
    )
    smoothed_mean = (F.sum(label.cast("double")) + _PRIOR_ROWS * global_mean) / (
        count("*") + _PRIOR_ROWS
    )
    return join_lookup(
        df,
        stage(
            train_df.groupBy(group_col).agg(
                F.round(smoothed_mean, _SIGNIFICANT_DIGITS).alias(f"{group_col}_level")
            )
        ),
        [group_col],
    )


def fit_linear(df: DataFrame, label: Column, features: Mapping[str, Column]) -> Column:
    """Fit ``label`` by least squares on the training rows and return the prediction expression."""
    return _fit_glm(df, label, features, "gaussian")


def fit_logistic(
    df: DataFrame, label: Column, features: Mapping[str, Column]
) -> Column:
    """Fit a logistic regression for the binary ``label`` on the training rows and return the probability expression."""
    return _fit_glm(df, label, features, "binomial")


def _fit_glm(
    df: DataFrame, label: Column, features: Mapping[str, Column], family: str
) -> Column:
    """Fit a GLM on the training rows and return the prediction expression.

    Missing features are imputed with the training mean, and values are clipped to the training range.
    """
    columns = {
        name: _finite_or_null(value)
        for name, value in {"label": label, **features}.items()
    }
    train_df = df.filter(TRAINING_COLUMN).select(
        *(value.alias(name) for name, value in columns.items())
    )
    stat_exprs = (
        struct(F.min(name), F.max(name), avg(name)).alias(name) for name in columns
    )
    stats = train_df.agg(*stat_exprs).first().asDict()
    non_constant_cols = [name for name, (low, high, _) in stats.items() if low != high]
    if non_constant_cols[:1] != ["label"] or len(non_constant_cols) == 1:
        return lit(_round_significant(stats["label"][2] or 0.0))

    def impute_and_clip(name: str, value: Column) -> Column:
        low, high, mean = stats[name]
        return least(
            greatest(coalesce(value, lit(_round_significant(mean))), lit(low)),
            lit(high),
        )

    feature_cols = non_constant_cols[1:]
    prepared_df = train_df.select(
        "label",
        *(impute_and_clip(name, col(name)).alias(name) for name in feature_cols),
    )
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(prepared_df)
    model = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY).fit(
        assembled_df
    )
    terms = (
        _round_significant(weight) * impute_and_clip(name, columns[name])
        for name, weight in zip(feature_cols, model.coefficients)
    )
    score = sum(terms, lit(_round_significant(model.intercept)))
    return 1 / (1 + exp(-score)) if family == "binomial" else score


def _finite_or_null(value: Column) -> Column:
    value = value.cast("double")
    return when(F.abs(value) < 1e100, value)


def _round_significant(number: float) -> float:
    return float(f"{number:.{_SIGNIFICANT_DIGITS}g}")
