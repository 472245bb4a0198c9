import random
import re
from collections import Counter

import numpy as np
import pytest

from downfield.llm import collocations


def all_phrases(rows):
    """Every phrase of up to four words and how often it occurs, by lang."""
    found = {}
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[()] += len(words)
            for k in range(1, 5):
                counts.update(zip(*(words[i:] for i in range(k)), strict=False))
    return found


def report(counts, support):
    """The phrases to be reported with their figures, straight from the definition."""
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        parts = lambda p: {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
        held = {x for p, a in frequent.items() for x in parts(p) if 100 * a >= 80 * f[x]}
        for p, a in frequent.items():
            if p not in held:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                yield lang, " ".join(p), a, f[p[:k]], f[p[k:]], score


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    common = ["New York", "by and large", "the the the the the", "Éa É\t b", "a,b", "x\x00y  z!"]
    text = lambda: " ".join(chance.choices(common, k=5) + chance.choices(["of", "The", "in.", "it\n", "é"], k=12))
    return [(text(), chance.choice(["en", "de", None])) for _ in range(400)] + [(None, "en"), ("", None), ("z" * 200_000, "en")]


def test_phrases_equal_counting_all(spark, rows, tmp_path):
    table = spark.createDataFrame([(*r, "x", -1) for r in rows], "text string, lang string, phrase string, count int").repartition(5)
    counts = collocations.count_phrases(table, str(tmp_path))
    every = all_phrases(rows)
    assert sorted(map(tuple, counts.collect())) == sorted((lang, " ".join(p), a) for lang, f in every.items() for p, a in f.items() if a >= 30 or not p)
    assert sorted(map(tuple, collocations.score_phrases(counts).collect())) == sorted(report(every, 30))


def test_a_full_filter_changes_nothing(spark, rows, tmp_path, monkeypatch):
    table = spark.createDataFrame(rows, "text string, lang string")
    exact = collocations.count_phrases(table, str(tmp_path / "a"), support=7).collect()
    # With all bits set, every phrase becomes a candidate.
    monkeypatch.setattr(collocations, "_filter", lambda hashes: spark.sparkContext.broadcast(np.full(4096, 255, np.uint8)))
    assert sorted(exact) == sorted(collocations.count_phrases(table, str(tmp_path / "b"), support=7).collect())


def test_phrases_of_no_texts(odd, tmp_path):
    assert collocations.score_phrases(collocations.count_phrases(odd, str(tmp_path / "a"))).count() == 0
    assert collocations.count_phrases(odd.limit(0), str(tmp_path / "b")).count() == 0
