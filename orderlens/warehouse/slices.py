"""The dashboard's two filters: customer states and half-years."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Slice:
    """An order filter on customer ``states`` and ``half_years``, such as ``2017-H2``. None disables that filter."""

    states: Collection[str] | None = None
    half_years: Collection[str] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.states, str) or isinstance(self.half_years, str):
            raise TypeError("Give states and half-years as collections, such as ['SP']")
        for label in self.half_years or ():
            if not re.fullmatch(r"\d{4}-H[12]", label):
                raise ValueError(f"{label!r} is not a half-year like 2017-H2")

    @property
    def months(self) -> list[str]:
        first_month = {"H1": 1, "H2": 7}
        labels = sorted(set(self.half_years or ()))
        return [
            f"{label[:4]}-{first_month[label[5:]] + offset:02}"
            for label in labels
            for offset in range(6)
        ]

    def of_periods(self, fact: DataFrame) -> DataFrame:
        """Filter a fact table to the selected half-years by ``order_month``, the partition column of stored facts."""
        return (
            fact
            if self.half_years is None
            else fact.filter(col("order_month").isin(self.months))
        )

    def of_states(self, customers: DataFrame) -> DataFrame:
        """Filter the customer dimension to the selected states."""
        return (
            customers
            if self.states is None
            else customers.filter(col("customer_state").isin(list(self.states)))
        )


ALL_ORDERS = Slice()
