"""Licence notices in documents, found by the places of their rarest words.

Which words are rare is counted over the whole corpus. Every template is
indexed by its rarest words and their offsets. A document's own licence words
that the index holds give the places where a template would have to start;
places that the rarest words agree on are then verified by the template's key
phrase, word for word. Everything is built from Spark's own functions, and a
document never leaves its row.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.sources.tables import read_table

# Label, the phrase that must be there in full, and the notice around it.
TEMPLATES = (
    ("mit", "under the mit license", "licensed under the mit license"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("gpl", "gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "gnu affero general public license", "redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "mozilla public license v 2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("all-rights-reserved", "all rights reserved", "copyright all rights reserved"),
)
# The first templates are the phrases that are always reported.
N_BASE = 3
# Words by which each template is looked up.
ANCHORS = 2

# Everything that is no digit, no ASCII letter and not beyond ASCII parts words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with ASCII letters in lower case; none for null."""
    # The Kelvin sign alone turns into an ASCII letter in lower case, so another sign stands in for it.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u212b")))
    return F.array_remove(F.split(lower, BETWEEN), "")


def word_weights(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every template word over all documents.

    Only words of the templates are counted, so what reaches the driver is
    bounded by them.
    """
    vocabulary = sorted({w for _, _, notice in TEMPLATES for w in notice.split()})
    shared = F.array_intersect(words_of(F.col(f"`{text}`")), F.array(*map(F.lit, vocabulary)))
    rows = docs.select(F.explode(F.concat(shared, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in rows.collect()}
    n = counts.pop("", 0)
    return {w: math.log((n + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}


def _postings(weights: dict[str, float]) -> dict[str, list[tuple[int, int]]]:
    """For each anchor word, the templates it stands for and its offset from the key phrase's first word."""
    found: dict[str, list[tuple[int, int]]] = {}
    for number, (_, phrase, _) in enumerate(TEMPLATES):
        words = phrase.split()
        for word in sorted(set(words), key=lambda w: (-weights[w], w))[:ANCHORS]:
            found.setdefault(word, []).extend((number, k) for k, w in enumerate(words) if w == word)
    return found


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `n_words` and `licences`, the notices in each row's whole text.

    A notice has the template's number, label, the word at which its key
    phrase starts (from 0), the number of words of that phrase and a score: the share of the
    notice's words, weighted by rarity, that stand where the template has
    them. A null text counts as empty. Rows are independent; columns of those
    names are replaced.
    """
    weights = word_weights(docs, text)
    postings = _postings(weights)
    place = "array<struct<template: int, offset: int>>"
    index = F.create_map(*(x for word, places in postings.items() for x in (F.lit(word), F.array(*(F.struct(F.lit(t).alias("template"), F.lit(k).alias("offset")) for t, k in places)).cast(place))))
    phrases = F.array(*(F.array(*map(F.lit, phrase.split())) for _, phrase, _ in TEMPLATES))

    anchors = F.array_compact(F.transform("_words", lambda w, i: F.when(w.isin(*postings), F.struct(w.alias("word"), i.alias("at")))))
    starts = F.flatten(
        F.transform("_anchors", lambda x: F.transform(F.try_element_at(index, x["word"]), lambda p: F.struct(p["template"].alias("template"), (x["at"] - p["offset"]).alias("start"))))
    )
    starts = F.sort_array(starts)
    needed = F.array(*(F.lit(sum(len([k for t, k in places if t == number]) for places in postings.values())) for number in range(len(TEMPLATES))))
    # Equal places stand next to each other in order: the first one and the last one needed must be equal.
    before = lambda i: F.when(i > 0, F.get("_starts", i - 1))
    agreed = F.filter("_starts", lambda x, i: (x["start"] >= 0) & F.get("_starts", i + F.get(needed, x["template"]) - 1).eqNullSafe(x) & ~before(i).eqNullSafe(x))

    def verified(x: Column) -> Column:
        phrase = F.get(phrases, x["template"])
        return F.slice("_words", x["start"] + 1, F.size(phrase)) == phrase

    def score(x: Column) -> Column:
        cases = F.lit(None).cast("double")
        for number, (_, phrase, notice) in enumerate(TEMPLATES):
            before = len(notice[: notice.index(phrase)].split())
            total = sum(weights[w] for w in notice.split()) or 1.0
            parts = [F.when(F.get("_words", x["start"] + (k - before)) == w, weights[w] / total).otherwise(0.0) for k, w in enumerate(notice.split())]
            cases = F.when(x["template"] == number, F.least(F.lit(1.0), sum(parts[1:], parts[0]))).otherwise(cases)
        return cases

    labels = F.array(*(F.lit(label) for label, _, _ in TEMPLATES))
    notices = F.transform(
        F.filter("_agreed", verified),
        lambda x: F.struct(x["template"].alias("template"), F.get(labels, x["template"]).alias("label"), x["start"].alias("start"), F.size(F.get(phrases, x["template"])).alias("length"), score(x).alias("score")),
    )
    steps = docs.drop("n_words", "licences").withColumn("_words", words_of(F.col(f"`{text}`")))
    for name, column in (("_anchors", anchors), ("_starts", starts), ("_agreed", agreed), ("licences", notices)):
        steps = steps.withColumn(name, column)
    return steps.withColumn("n_words", F.size("_words").cast("bigint")).drop("_words", "_anchors", "_starts", "_agreed")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("licences", lambda x: x["template"] < N_BASE)
    starts = F.transform(base, lambda x: x["start"].cast("bigint"))
    listed = lambda x: F.array_join(F.array_sort(F.array_distinct(F.transform(x, lambda y: y["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
