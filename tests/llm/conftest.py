import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""
    def build(*rows, columns="doc_id long, text string"):
        return spark.createDataFrame(list(rows), columns)
    return build
