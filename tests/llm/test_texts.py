"""Operators that treat each document on its own."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from downfield.llm import bpe, contamination, language, licences, personal_data, token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_joined_halves_equal_the_library(library):
    codec, chance = bpe.Codec(library.to_str(), leaf_chars=16), random.Random(1)
    alphabets = ["abcdefgh", "the'sreltvm!!1a", "é́eèßİΣσς", "😀🟩a中文字符", "aA\x1c\x85  b", "0123abc!?.'\"", "aaaa"]
    for _ in range(1500):
        text = "".join(chance.choices(chance.choice(alphabets), k=chance.randint(0, 200))) + chance.choice(["", "<|endoftext|>x"])
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected_ids(library, text)
        assert codec.decode(ids) == library.decode(expected_ids(library, text), skip_special_tokens=False)


def test_encoding_keeps_odd_rows(spark, odd, library):
    vocabulary = bpe.read_vocabulary(spark)
    rows = bpe.decode(bpe.encode(odd, vocabulary).select("doc_id", "text", "encoding.*"), vocabulary).collect()
    assert len(rows) == odd.count()
    for row in rows:
        ids = expected_ids(library, row["text"])
        assert row["n_tokens"] == len(ids) and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, odd, library, tmp_path):
    rows = [(i, "word " * (i % 700)) for i in range(300)]
    manifest = token_files.write_token_files(docs(rows), bpe.read_vocabulary(spark), str(tmp_path / "a"), length=64)
    found, at = {r["doc_id"]: r for r in token_files.read_documents(manifest).collect()}, 0
    for i, text in rows:
        ids = np.array([*expected_ids(library, text), token_files.END_ID], "<u4")
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    first = manifest.orderBy("shard").first()
    tokens, mask = token_files.read_sequence(first["path"], 0)
    assert len(tokens) == 64 and mask.all()
    # Both are views of the file, not copies.
    assert not tokens.flags.owndata and not mask.flags.owndata and mask.dtype == bool
    last = token_files.read_sequence(first["path"], (first["n_ids"] - 1) // 64)[1]
    assert last.sum() == (first["n_ids"] - 1) % 64 + 1

    assert token_files.read_documents(token_files.write_token_files(odd, bpe.read_vocabulary(spark), str(tmp_path / "b"))).count() == odd.count()
    assert token_files.read_documents(token_files.write_token_files(odd.limit(0), bpe.read_vocabulary(spark), str(tmp_path / "c"))).count() == 0


def test_language_of_unseen_and_mixed_texts(spark, docs, odd, small_dir):
    table = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet"))
    model = spark.sparkContext.broadcast(language.fit(table.where(~language.held_out())))
    found = language.identify(table.where(language.held_out() & F.col("lang").isNotNull()), model)
    assert found.select(F.avg((F.col("lang") == F.col("language.lang")).cast("int"))).first()[0] > 0.98

    texts = {r["lang"]: r["text"][:400] for r in table.where("lang in ('en', 'de') and n_chars > 1000").collect()}
    mixed = language.identify(docs([(1, texts["en"] + ". " + texts["de"])]), model).first()["language"]
    assert [s["lang"] for s in mixed["spans"]] == ["en", "de"] and 0.3 < mixed["score"] < 0.7

    rows = language.identify(odd, model).collect()
    assert len(rows) == odd.count()
    assert all((r["language"]["lang"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in rows)


def test_texts_without_a_letter_have_no_language(spark, docs, small_dir):
    model = spark.sparkContext.broadcast(language.fit(spark.read.parquet(os.path.join(small_dir, "documents.parquet"))))
    flag = "\U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f"
    found = language.identify(docs([(1, flag), (2, "\U000f0000 12"), (3, "\U00020000")]), model)
    assert [r["language"]["lang"] == "und" for r in found.orderBy("doc_id").collect()] == [True, True, False]


def test_nothing_to_learn_from(odd):
    model = language.fit(odd.limit(0))
    assert model.languages == [] and next(language._label(["some text"], model))["lang"] == "und"


def test_benchmark_items_found_with_a_changed_word(spark, docs, odd):
    chance = random.Random(2)
    words = ["".join(chance.choices("etaoinshrdlu", k=chance.randint(2, 9))) for _ in range(3000)]
    items = [chance.choices(words, k=40) for _ in range(30)]
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (98, None), (99, "too short")], "item_id bigint, text string")
    rows = []
    for i, item in enumerate(items):
        item = list(item)
        item[chance.randrange(40)] = "changed"
        rows.append((i, " ".join(chance.choices(words, k=200) + item + chance.choices(words, k=90)).title()))
    rows += [(100 + i, " ".join(chance.choices(words, k=300))) for i in range(30)]
    found = {(r["doc_id"], x["item_id"]) for r in contamination.find_items(docs(rows), benchmark).collect() for x in r["leaks"]}
    assert found == {(i, i) for i in range(30)}
    assert all(not r["leaks"] for r in contamination.find_items(odd, benchmark).collect())
    assert contamination.find_items(odd, benchmark.limit(0)).count() == odd.count()


def test_long_benchmark_items_found_with_scattered_changes():
    chance = random.Random(12)
    stock, items, texts = [f"w{i}" for i in range(5000)], [], []
    for i in range(300):
        n, changes = chance.choice([(70, 2), (150, 5), (300, 11)])
        item = chance.choices(stock, k=n)
        text = list(item)
        for at in chance.sample(range(n), changes):
            text[at] = "changed"
        items.append((i, " ".join(item)))
        texts.append(" ".join([*chance.choices(stock, k=40), *text, *chance.choices(stock, k=40)]))
    sets = lambda text: {tuple(w[i : i + 5]) for w in [text.split()] for i in range(len(w) - 4)}
    expected = [{i} if len(sets(item) & sets(text)) >= 0.8 * len(sets(item)) else set() for (i, item), text in zip(items, texts, strict=True)]
    assert sum(map(len, expected)) > 250
    assert [set(x) for x in contamination._matches(texts, contamination.prepare_items(items))] == expected


def test_short_benchmark_items_found_word_for_word(spark, docs, monkeypatch):
    items = [(1, "Oslo"), (2, "north sea"), (3, "three short words"), (4, "who wrote this book"), (5, "?!")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [(1, "In Oslo, today"), (2, "the north-sea is cold"), (3, "three short old words"), (4, "So: who wrote THIS book"), (5, "north of the sea ?!"), (6, "three short words")]
    found = lambda: {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in contamination.find_items(docs(rows), benchmark).collect()}
    expected = {1: [1], 2: [2], 3: [], 4: [4], 5: [], 6: [3]}
    assert found() == expected
    monkeypatch.setattr(contamination, "ITEMS_PER_BLOCK", 2)
    assert {k: sorted(v) for k, v in found().items()} == expected


def test_items_that_share_a_wording_are_told_apart():
    asked = "read the text below with care and choose the one answer"
    own = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(3000)]
    items = contamination.prepare_items([(i, f"{asked} {text}") for i, text in enumerate(own)])
    texts = [asked, f"{asked} {own[7]}", f"{asked} something else"]
    assert [set(x) for x in contamination._matches(texts, items)] == [set(), {7}, set()]


def test_benchmark_items_weigh_the_same_in_blocks(spark, docs, monkeypatch):
    chance = random.Random(13)
    own = [" ".join(f"w{chance.randrange(5000)}" for _ in range(40)) for _ in range(40)]
    asked = "read the text below with care and choose the one answer that fits best"
    benchmark = spark.createDataFrame([(i, f"{asked} {text}") for i, text in enumerate(own)], "item_id bigint, text string")
    # Each document has an item's own words only, without the wording that all items share.
    table = docs(list(enumerate(own)))
    found = lambda: {(r["doc_id"], x["item_id"], round(x["similarity"], 9)) for r in contamination.find_items(table, benchmark).collect() for x in r["leaks"]}
    whole = found()
    assert {x[:2] for x in whole} == {(i, i) for i in range(40)}
    monkeypatch.setattr(contamination, "ITEMS_PER_BLOCK", 13)
    assert found() == whole


def test_fixed_formats_equal_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    chance = random.Random(3)
    for _ in range(3000):
        text = "".join(chance.choices(["1", "2.", "0", "9", "@", "a", ".b", " ", "-", "(", "1234", "c@d.e", "1.2.3.4"], k=chance.randint(0, 25)))
        found = personal_data.fixed_formats(text)
        assert [(a, b) for a, k, b in found if k == 0] == [m.span() for m in email.finditer(text)]
        assert [(a, b) for a, k, b in found if k == 1] == [m.span() for m in address.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]


def test_context_finds_identifiers_of_unknown_form(docs, odd, tmp_path):
    # All numbers and addresses here are made up for the test.
    rows = [(i, f"please call my phone +1 (555) 010-{i:04d} now") for i in range(20)]
    rows += [(50, "please call my phone 5550-1234 now"), (51, "the year 20251999 was long")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs(rows), str(tmp_path / "a")).collect()}
    assert [tuple(x) for x in found[50]["learned"]] == [(21, 3, 30)]
    assert found[51]["learned"] == [] and len(found[0]["base"]) == 1
    assert personal_data.find_personal_data(odd, str(tmp_path / "b")).count() == odd.count()
    assert personal_data.find_personal_data(odd.limit(0), str(tmp_path / "c")).count() == 0


def test_context_finds_numbers_written_with_spaces(docs, tmp_path):
    # All numbers here are made up for the test.
    rows = [(i, f"well, my phone number is +1 (555) 010-{i:04d} today") for i in range(20)]
    rows += [(50, "well, my phone number is 555 0101 today"), (51, "well, my phone number is 020 794 609, today"), (52, "In 2020, 15 of 300 came")]
    found = {r["doc_id"]: [r["text"][x["start"] : x["end"]] for x in r["learned"]] for r in personal_data.find_personal_data(docs(rows), str(tmp_path)).join(docs(rows).select("doc_id", "text"), "doc_id").collect()}
    assert [found[i] for i in (50, 51, 52)] == [["555 0101"], ["020 794 609"], []]


def test_context_finds_secrets(docs, tmp_path):
    # All keys here are made up for the test.
    chance = random.Random(21)
    key = lambda n: "".join(chance.choices("0123456789abcdef", k=n - 2)) + "a1"
    word = lambda: "".join(chance.choices("etaoinshrdlu", k=7))
    rows = [(i, f'{word()} {word()} token = "{key(40)}"### {word()}') for i in range(30)]
    rows += [(50, f"{word()} token='k3y-41997' {word()}"), (51, f"{word()} {key(40)} {word()}"), (52, f"{word()} total = 41997 {word()}")]
    found = personal_data.find_personal_data(docs(rows), str(tmp_path)).join(docs(rows).select("doc_id", "text"), "doc_id").collect()
    found = {r["doc_id"]: [(personal_data.KINDS[x["kind"]], r["text"][x["start"] : x["end"]]) for x in r["learned"]] for r in found}
    assert all(found[i] == [("secret", re.search("[0-9a-f]{40}", rows[i][1])[0])] for i in range(30))
    assert [found[i] for i in (50, 51, 52)] == [[("secret", "k3y-41997")], [], []]


def test_trust_spreads_as_by_hand(spark, tmp_path):
    edges = [("call _", "p1", 3), ("call _", "p2", 3), ("call _", "p3", 3), ("call _", "x", -1)]
    edges += [("ring _", "p1", 3), ("ring _", "p2", 3), ("ring _", "x", -1), ("ring _", "y", -1), ("year _", "p1", 3), ("year _", "z", -1)]
    found = personal_data.trusted_values(spark.createDataFrame(edges, "pattern string, value string, kind int"), str(tmp_path))
    # First x counts with 3/4. Then it vouches for y with (2 + 3/4) / 4 and gains itself: (3 + 3/4) / 4. The third round adds no value.
    assert {(r["value"], r["kind"], r["trust"]) for r in found.collect()} == {("x", 3, (3 + 0.9375) / 4), ("y", 3, (2 + 0.9375 + 0.6875) / 4)}


def test_licence_places_equal_a_scan_for_phrases(docs, odd):
    chance = random.Random(4)
    words = "under the mit license apache version 2 cc by nc x".split()
    rows = [(i, "-".join(chance.choices(words, k=30)) + ". Under the MIT License; CC BY-NC") for i in range(200)]
    phrases = [phrase.split() for _, phrase, _ in licences.TEMPLATES[: licences.N_BASE]]
    for row in licences.find_licences(docs(rows)).collect():
        text = re.findall("[a-z0-9]+", row["text"].lower())
        expected = sorted((k, i) for k, p in enumerate(phrases) for i in range(len(text)) if text[i : i + len(p)] == p)
        assert sorted((x["template"], x["start"]) for x in row["licences"] if x["template"] < licences.N_BASE) == expected
        assert row["n_words"] == len(text) and all(0 < x["score"] <= 1 for x in row["licences"])
    assert all(r["licences"] == [] for r in licences.find_licences(odd).collect())


def test_licences_in_a_text_of_nothing_but_their_words(docs):
    words = ["apache", "version"] * 30_000 + "apache license version 2".split()
    found = licences.find_licences(docs([(1, " ".join(words)), (2, "a text")])).orderBy("doc_id").first()["licences"]
    assert [(x["label"], x["start"]) for x in found] == [("apache-2", 60_000)]
