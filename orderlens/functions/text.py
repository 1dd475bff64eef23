"""Formatting and normalization of city and category names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
)

from orderlens.functions import ColumnOrName, as_column

_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each run of cased letters: ``d'oeste`` becomes ``D'Oeste`` and ``4o`` becomes ``4O``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after each uncased
    character and removed afterwards. All three steps support codegen.
    """
    padded = regexp_replace(text, _UNCASED, "$0 ")
    return regexp_replace(initcap(padded), f"({_UNCASED}) ", "$1")


def underscores_to_spaces(text: ColumnOrName) -> Column:
    return translate(text, "_", " ")


def category_name(english_name: ColumnOrName, source_name: ColumnOrName) -> Column:
    """Return the English category name, falling back to the name in the export, then to ``unknown``."""
    return coalesce(english_name, source_name, lit("unknown"))


def category_label(english_name: ColumnOrName, source_name: ColumnOrName) -> Column:
    """A category as reports show it: ``bed_bath_table`` becomes ``Bed Bath Table``."""
    return title_case(underscores_to_spaces(category_name(english_name, source_name)))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase a name, strip accents, and collapse and trim spaces. Punctuation is preserved.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct names.
    """

    @pandas_udf("string")
    def normalize_nfd(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFD")

    # Marked nondeterministic so the optimizer doesn't duplicate the UDF in a filter or push it below an aggregate.
    unaccented = lower(
        regexp_replace(
            normalize_nfd.asNondeterministic()(as_column(text)), r"\p{M}", ""
        )
    )
    return trim(regexp_replace(unaccented, " +", " "))
