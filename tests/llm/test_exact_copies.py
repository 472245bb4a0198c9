import os
import random
import re

import duckdb
from pyspark.sql import functions as F

from downfield.llm import exact_copies


def expected(rows):
    """For each row, the key that stays and the size of its group, by comparing texts one by one."""
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), key is None, key))
    normal = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows]
    return sorted((repr(key), min(groups[x], key=repr if None in groups[x] else None)[2], len(groups[x])) for (key, _), x in zip(rows, normal, strict=True))


def found(marked):
    return sorted((repr(r["doc_id"]), r["copies"]["keep_id"], r["copies"]["size"]) for r in marked.collect())


def test_copies_equal_comparing_texts(docs, tmp_path):
    chance = random.Random(1)
    rows = [(i, "".join(chance.choices(["a", "b", " ", "\t", "\x0b", " "], k=chance.randint(0, 6)))) for i in range(800)]
    rows += [(800 + i, "one text in a third of all rows") for i in range(400)]
    table = docs(rows).repartition(7)
    assert found(exact_copies.mark_exact_copies(table, str(tmp_path / "a"))) == expected(rows)
    # With a digest that most texts share, the texts themselves must tell them apart.
    weak = exact_copies.mark_exact_copies(table, str(tmp_path / "b"), digest=lambda x: F.char_length(x).cast("string"))
    assert found(weak) == expected(rows)
    kept = exact_copies.drop_exact_copies(table, str(tmp_path / "c"))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({keep for _, keep, _ in expected(rows)})
    assert kept.columns == table.columns


def test_copies_of_odd_rows(odd, tmp_path):
    rows = exact_copies.mark_exact_copies(odd, str(tmp_path / "a")).collect()
    assert len(rows) == odd.count()
    # Null, empty and blank texts are equal; the longest original stays.
    assert {r["copies"]["keep_id"] for r in rows if r["doc_id"] in (1, 2, 3)} == {3}
    assert [r["copies"]["keep_id"] for r in rows if r["doc_id"] is None] == [None]
    assert [r["copies"]["kept"] for r in rows if r["doc_id"] == 4] == [True, True]
    assert exact_copies.drop_exact_copies(odd, str(tmp_path / "b")).count() == 5
    assert exact_copies.drop_exact_copies(odd.limit(0), str(tmp_path / "c")).count() == 0


def test_document_copies_equal_sql(spark, small_dir):
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(small_dir, 'documents.parquet')}'")
        assert sorted(map(tuple, exact_copies.document_copies(spark, small_dir).collect())) == sorted(con.execute(exact_copies.DOCUMENT_COPIES_SQL).fetchall())
