import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts, with ids from 0 and columns whose names operators also use."""

    def build(texts, sources=None):
        rows = [(i, t, "en", sources[i] if sources else "a", 0, "x", i, "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS + ", id string, runs bigint, row string")

    return build
