"""Operators that compare documents, lines and vectors with each other."""

import random

import numpy as np
from pyspark.sql import functions as F

from downfield.llm import near_copies, near_vectors, repeated_lines, repeated_passages
from downfield.llm.components import connected


def words(chance, n):
    return ["".join(chance.choices("etaoinshrdlu", k=chance.randint(2, 9))) for _ in range(n)]


def test_connected_groups(spark, tmp_path):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    links = spark.createDataFrame(chain, "a bigint, b bigint")
    assert {r["node"]: r["component"] for r in connected(links, str(tmp_path)).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_near_copies_equal_comparing_all(docs, odd, tmp_path):
    chance = random.Random(1)
    stock, texts = words(chance, 4000), []
    for _ in range(40):
        text = chance.choices(stock, k=chance.randint(30, 200))
        for _ in range(chance.choice([1, 2, 9])):
            copy = list(text)
            for _ in range(chance.randint(0, 4)):
                copy[chance.randrange(len(copy))] = chance.choice(stock)
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    linked = [[j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j in near)]) for i, near in enumerate(linked)]
    found = {r["doc_id"]: r for r in near_copies.join_near_copies(docs(list(enumerate(texts))), str(tmp_path / "a")).collect()}
    links = sum(map(len, linked))
    assert links > 100 and 0.98 * links <= sum(r["n_links"] for r in found.values()) <= links
    assert sum(found[i]["class_id"] != g for i, g in enumerate(group)) <= 2
    kept = near_copies.drop_near_copies(docs(list(enumerate(texts))), str(tmp_path / "b"))
    assert kept.count() == sum(r["kept"] for r in found.values())


def test_near_copies_of_odd_rows(odd, tmp_path):
    rows = near_copies.join_near_copies(odd, str(tmp_path / "a")).collect()
    assert len(rows) == odd.count() and sum(r["n_links"] for r in rows) == 2
    assert near_copies.drop_near_copies(odd, str(tmp_path / "b")).count() == odd.count() - 1
    assert near_copies.join_near_copies(odd.limit(0), str(tmp_path / "c")).count() == 0


def test_edit_distance_within_a_band():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    chance = random.Random(2)
    for _ in range(4000):
        a, b = ("".join(chance.choices("ab", k=chance.randint(0, 9))) for _ in range(2))
        assert repeated_lines.within_edits(a, b) == (distance(a, b) <= repeated_lines.EDITS)
        if min(len(a), len(b)) >= 6 and distance(a, b) <= repeated_lines.EDITS:
            entries = repeated_lines._entries([a, b])
            assert set(entries[:, 0]) & set(entries[:, 1])


def test_lines_that_share_a_segment_are_linked_as_by_comparing_all():
    chance = random.Random(6)
    start, lines = "Every one of these lines starts with the same words ", []
    for _ in range(60):
        line = start + "".join(chance.choices("abcde ", k=chance.choice([3, 30])))
        for _ in range(chance.randint(1, 3)):
            at = chance.randrange(len(line))
            lines.append(line[:at] + chance.choice(["", "x", "yz"]) + line[at + chance.randint(0, 1) :])
    lines = sorted(set(lines))

    def groups(links):
        group = list(range(len(lines)))
        for _ in lines:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    every = [(i, j) for i in range(len(lines)) for j in range(i) if repeated_lines.within_edits(lines[i], lines[j])]
    found = repeated_lines._links([(i, 0, line) for i, line in enumerate(lines)], across=False)
    assert len(set(groups(every))) < len(lines) and groups(list(found)) == groups(every)


def test_repeated_lines_leave_the_first_and_whole_copies(docs, odd, tmp_path):
    chance = random.Random(3)
    stock, common = words(chance, 2000), "This line stands in many documents, with small changes."
    bodies = [" ".join(chance.choices(stock, k=60)) for _ in range(12)]
    rows = [(i, f"{body}\n{common[:20]}{'!' * (i % 3)}{common[20:]}\n\nend {i}") for i, body in enumerate(bodies)]
    rows.append((50, rows[3][1]))
    found = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(docs(rows), str(tmp_path / "a")).collect()}
    assert found[0]["text"] == rows[0][1] and found[0]["n_spare"] == 0
    assert all(found[i]["text"] == f"{bodies[i]}\n\nend {i}" for i in range(1, 12))
    assert found[50]["text"] == rows[3][1]
    odd = odd.withColumn("spare", F.lit("a name that the operator uses"))
    same = repeated_lines.drop_repeated_lines(odd, str(tmp_path / "b")).select("text").collect()
    assert sorted(map(repr, same)) == sorted(map(repr, odd.select("text").collect()))
    assert repeated_lines.drop_repeated_lines(odd.limit(0), str(tmp_path / "c")).count() == 0


def test_repeated_lines_are_cut_from_documents_that_hold_little_else(docs, tmp_path):
    chance = random.Random(7)
    stock = words(chance, 2000)
    lines = [" ".join(chance.choices(stock, k=12)) for _ in range(12)]
    rows = [(i, f"{line}\nend {i}") for i, line in enumerate(lines[:10])]
    rows += [(20, "\n".join([lines[10]] * 5)), (21, "\n".join([*lines[:10], lines[11]]))]
    found = {r["doc_id"]: (r["text"], r["n_spare"]) for r in repeated_lines.drop_repeated_lines(docs(rows), str(tmp_path)).collect()}
    assert found == {**{i: (text, 0) for i, text in rows[:10]}, 20: (lines[10], 4), 21: (lines[11], 10)}


def test_passages_shared_by_documents(docs, odd):
    chance = random.Random(4)
    stock = words(chance, 20000)
    texts, planted = [chance.choices(stock, k=300) for _ in range(200)], set()
    for i in range(0, 100, 2):
        passage = chance.choices(stock, k=60)
        for k in (i, i + 1):
            at = chance.randrange(300)
            texts[k][at:at] = passage
            planted.add(k)
    table = docs([(i, " ".join(x)) for i, x in enumerate(texts)])
    passages = repeated_passages.find_repeated_passages(table)
    found = {r["doc_id"]: r for r in passages.collect()}
    assert not set(found) - planted and len(planted - set(found)) <= 2
    assert all((r["n_spare"] == 0) == (i % 2 == 0) for i, r in found.items())
    left = {r["doc_id"]: r["text"] for r in repeated_passages.without_spare_passages(table, passages).collect()}
    assert all(len(left[i].encode()) == len(" ".join(x)) - (found[i]["n_spare"] if i in found else 0) for i, x in enumerate(texts))
    assert repeated_passages.find_repeated_passages(odd).count() == 0


def test_passages_repeated_within_a_document(docs):
    chance = random.Random(9)
    stock = words(chance, 20000)
    some = lambda n: " ".join(chance.choices(stock, k=n))
    own, shared = some(80), some(80)
    table = docs([(1, f"{some(50)} {own} {some(50)} {own} {some(50)}"), (2, f"{shared} {some(50)} {shared}"), (3, f"{some(50)} {shared}")])
    passages = repeated_passages.find_repeated_passages(table)
    left = {r["doc_id"]: r["text"] for r in repeated_passages.without_spare_passages(table, passages).collect()}
    middle = lambda text: text[100:-100]
    assert [left[1].count(middle(own)), left[2].count(middle(shared)), left[3].count(middle(shared))] == [1, 1, 0]


def test_near_vectors_equal_comparing_all(spark, tmp_path):
    random_numbers = np.random.default_rng(5)
    centres = random_numbers.normal(size=(60, 16))
    vectors = np.repeat(centres, random_numbers.integers(1, 12, 60), axis=0)
    vectors = (vectors + random_numbers.normal(scale=0.17, size=vectors.shape)).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    group = np.arange(len(links))
    for _ in group:
        group = np.minimum(group, np.where(links, group[None, :], len(group)).min(1))
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, []), (1005, [1.0]), (1006, [2.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id bigint, embedding array<float>")
    found = {r["vec_id"]: r for r in near_vectors.group_near_vectors(table, str(tmp_path / "a")).collect()}
    assert [found[i]["n_links"] for i in range(len(links))] == links.sum(1).tolist()
    assert [found[i]["component_id"] for i in range(len(links))] == group.tolist()
    assert [found[i]["n_links"] for i in range(1000, 1007)] == [0, 0, 0, 0, 0, 1, 1]
    assert near_vectors.group_near_vectors(table.limit(0), str(tmp_path / "b")).count() == 0


def test_dense_groups_of_near_vectors_are_joined(spark, tmp_path):
    random_numbers = np.random.default_rng(8)
    vectors = random_numbers.normal(scale=0.01, size=(400, 32))
    # Cosines are about 0.99 within each group of 200 and 0.96 between the two.
    vectors[:, 0] += 1
    vectors[200:, 1] += 0.27
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    assert links[:200, 200:].mean() > 0.9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors.group_near_vectors(table, str(tmp_path)).collect()}
    assert [found[i]["n_links"] for i in range(400)] == (links.sum(1) - 1).tolist()
    assert {r["component_id"] for r in found.values()} == {0}


def test_graphs_of_vectors_stay_out_of_the_tables(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(400, 8))
    rows = spark.createDataFrame([(k, 8, k % 2, v.tolist()) for k, v in enumerate(vectors)], "node bigint, dims int, shard int, embedding array<double>")
    listed = near_vectors._graphs(rows, str(tmp_path)).collect()
    assert sorted(r.shard for r in listed) == [0, 1] and all(len(str(r)) < 1000 for r in listed)
    for row in listed:
        nodes, graph = near_vectors._read_graph(row.path, 8)
        assert sorted(nodes) == list(range(row.shard, 400, 2)) and len(graph.layers[0].members) == 200
