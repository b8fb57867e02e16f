"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.compare import sql_settings
from tests.llm.corpus import create_docs_df, odd_corpus


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with sql_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def docs(spark):
    return create_docs_df(spark, odd_corpus())


@pytest.fixture
def no_docs(spark):
    return create_docs_df(spark, [])
