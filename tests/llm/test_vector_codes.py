import numpy as np

from downfield.llm import vector_codes
from downfield.llm.cover_tree import CoverTree, squares


def lloyd(whole):
    """Codes, errors and codebooks by comparing every part with every entry."""
    codes, errors, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for step in range(5):
            nearest = ((part[:, None] - book[None]) ** 2).sum(2).argmin(1)
            for k in np.unique(nearest) if step < 4 else ():
                book[k] = part[nearest == k].sum(0) // (nearest == k).sum()
        codes.append(nearest)
        errors = errors + ((part - book[nearest]) ** 2).sum(1)
        books.append(book)
    return np.column_stack(codes), errors, books


def test_codes_equal_comparing_all(spark, tmp_path, monkeypatch):
    numbers = np.random.default_rng(3)
    vectors = numbers.normal(size=(40, 16))[numbers.integers(0, 40, 1500)] + numbers.normal(scale=0.02, size=(1500, 16))
    vectors[700:1100] = vectors[3]
    monkeypatch.setattr(vector_codes, "TREE_COMPONENTS", 6000)
    odd = [(-1, None), (-2, []), (-3, [float("nan")] * 16), (-4, [None] * 16), (-5, [float("inf")] * 16), (2000, [1.0] * 5)]
    table = spark.createDataFrame([*((i, v.tolist(), 7, "x") for i, v in enumerate(vectors)), *((*r, 7, "x") for r in odd)], "vec_id bigint, embedding array<double>, error int, row string")
    found, books = vector_codes.compress_vectors(table.repartition(3), str(tmp_path))
    codes, errors, expected = lloyd(np.floor(vectors * 1024).astype(np.int64))
    rows = {r["vec_id"]: (list(r["code"]), r["error"], r["row"]) for r in found.collect()}
    assert rows == {i: (codes[i].tolist(), errors[i], "x") for i in range(1500)}
    assert all((a == b).all() for a, b in zip(books, expected, strict=True))


def test_codes_of_odd_tables(spark, tmp_path):
    table = spark.createDataFrame([(None, [1e300, -1e300, 0.0]), (1, [1e300, 0.0, 1.0]), (1, [1e300, 0.0, 1.0])], "vec_id bigint, embedding array<double>")
    assert [r["error"] for r in vector_codes.compress_vectors(table, str(tmp_path / "a"))[0].collect()] == [0, 0, 0]
    none, books = vector_codes.compress_vectors(table.limit(0), str(tmp_path / "b"))
    assert none.count() == 0 and all(len(b) == 0 for b in books)


def test_whole_groups_go_to_an_entry():
    numbers = np.random.default_rng(4)
    centres = numbers.integers(-9000, 9000, (12, 8))
    vectors = np.repeat(centres, 300, axis=0) + numbers.integers(-40, 40, (3600, 8))
    tree = CoverTree.build(vectors)
    assert (tree.vectors == vectors[tree.order]).all()
    stretches = tree.nearest(centres)
    assert len(stretches) < 200
    start, end, entry = stretches[stretches[:, 0].argsort()].T
    assert (np.repeat(entry, end - start) == squares(tree.vectors, centres).argmin(1)).all()
