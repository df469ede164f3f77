import pytest


@pytest.fixture
def documents(spark):
    """Makes a document table of (doc_id, text) rows whose other columns have
    names that operators give their results."""

    def make(rows):
        schema = "doc_id long, text string, score string, n_tokens string, spans string, lang string"
        return spark.createDataFrame([(*r, "x", "x", "x", None) for r in rows], schema)

    return make
