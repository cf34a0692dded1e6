import pytest
from pyspark.sql import DataFrame

from hearthmart.workspace import store
from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge-case documents: nulls, blank and very long texts, duplicates and conflicting column names."""
    return with_conflicting_columns(store(table(spark, EDGE_CASE_ROWS), "odd"))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return table(spark, [])
