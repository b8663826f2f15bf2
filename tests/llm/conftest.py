import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table from rows and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
