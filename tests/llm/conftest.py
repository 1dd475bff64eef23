from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import samples


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return samples.documents(spark, samples.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return samples.documents(spark, [])
