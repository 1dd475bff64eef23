"""Column expressions implementing the warehouse's business rules for text, time, money and distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name for ``select``, since export headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
