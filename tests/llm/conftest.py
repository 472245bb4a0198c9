import pytest


@pytest.fixture
def docs(spark):
    """Make a documents-like table of (doc_id, text) rows, with columns whose names the operators use themselves."""

    def make(rows):
        rows = [(i, text, "en", "x", i, -1) for i, text in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, digest string, key bigint, n_words int")

    return make


# Rows that every operator must take: null keys and texts, empty, blank and repeated texts, and a very long one.
ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "a b"), (4, "same text here"), (4, "same text here"), (5, "x" * 300_000), (6, "😀 é́ \x00 \x1c")]


@pytest.fixture
def odd(docs):
    return docs(ODD)
