"""Every stage of the pipeline on odd rows."""

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ROWS = [(1, None), (2, ""), (3, " \n\t"), (None, "some words here"), (4, "same text here"), (4, "same text here"), (5, "x" * 200_000), (6, "12 \x00 \x1c")]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(i, text, None if i == 4 else "en", None, len(text or "")) for i, text in ROWS], DOCUMENTS)


# The keys that stay, by stage: rows without a letter have no language, and equal texts are copies.
KEPT = {
    "language": [None, 4, 4, 5],
    "lines": [None, 1, 2, 3, 4, 4, 5, 6],
    "benchmark": [None, 1, 2, 3, 4, 4, 5, 6],
    "tokens": [None, 1, 2, 3, 4, 4, 5, 6],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_rows(spark, documents, small_dir, name, stage):
    result = stage(spark, documents, small_dir)
    rows = result.collect()
    keys = sorted((r["doc_id"] for r in rows), key=lambda x: (x is not None, x))
    if name in KEPT:
        assert keys == KEPT[name]
    else:
        assert keys.count(4) == 1 and {None, 5, 6} <= set(keys)
    if name != "tokens":
        assert result.columns == documents.columns
    assert stage(spark, documents.limit(0), small_dir).count() == 0
