"""The language of documents and of the stretches within them.

Each word gets a score for every language from its letter trigrams, learned
from labelled documents. Only languages that use the word's script take part.
A Viterbi path over the words then labels them, paying a penalty for every
switch of language: single loan words stay with their surroundings, longer
stretches in another language are set apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import codes as text_codes
from downfield.sources.tables import read_table

# Trigrams share this many counters; the model holds one number for each counter and language.
BUCKETS = 2**16
# What a switch of language costs, in natural logarithms of probability.
SWITCH = 12.0
# A language belongs to a script if this share of its letters is written in it.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"
# The path advances through many documents at once, so larger groups take less time.
GROUP_CHARS = 1_000_000

# First code point of each range of scripts; a letter belongs to the last range that starts at or before it.
SCRIPTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Indic scripts
    0x0E00,  # Thai and Lao
    0x1000,  # Myanmar, Georgian and Ethiopic
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # Latin with marks
    0x1F00,  # Greek with marks
    0x2E80,  # Han radicals
    0x3040,  # Kana
    0x3400,  # Han
    0xAC00,  # Hangul syllables
    0xF900,  # Han, compatibility forms and all beyond
])
SAME = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 8, 0, 1, 10, 11, 10, 9, 10])
N_SCRIPTS = 12


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # [BUCKETS, languages], logarithms less their mean over the languages
    scripts: np.ndarray  # [N_SCRIPTS, languages], whether the language uses the script


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, text starts, word starts and ends, and each word's script."""
    codes, begins = text_codes.lower_codes(texts)
    starts, ends = text_codes.runs(codes, letters_only=True)
    scripts = SAME[np.searchsorted(SCRIPTS, codes[starts], side="right") - 1]
    return codes, begins, starts, ends, scripts


def _trigrams(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of the trigram around each letter of all words in turn, and where each word's begin."""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
    # Around a word everything counts as the same edge, whatever stands there.
    left, right = codes[at - 1], codes[np.minimum(at + 1, len(codes) - 1)]
    left[first] = 0
    right[first + lengths - 1] = 0
    mixed = left * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77) + right * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16), first


def fit(labelled: DataFrame, text: str = "text", label: str = "lang") -> Model:
    """Learn from every row with a text and a label.

    Tasks count trigrams and scripts, Spark adds them up. The driver receives
    at most BUCKETS + N_SCRIPTS numbers for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for first, texts in text_codes.groups(batch.column(0)):
                codes, begins, starts, ends, scripts = _words(texts)
                if not len(starts):
                    continue
                buckets, firsts = _trigrams(codes, starts, ends)
                names, numbers = np.unique(labels[first : first + len(texts)], return_inverse=True)
                of_word = numbers[np.searchsorted(begins, starts, side="right") - 1]
                of_letter = np.repeat(of_word, ends - starts)
                for k, name in enumerate(names):
                    total = totals.setdefault(str(name), np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                    total[:BUCKETS] += np.bincount(buckets[of_letter == k], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts[of_word == k], (ends - starts)[of_word == k], N_SCRIPTS).astype(np.int64)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], names=["lang", "at", "n"])

    rows = labelled.select(F.col(text), F.col(label)).where(f"{text} is not null and {label} is not null")
    counts = rows.mapInArrow(count, "lang string, at int, n bigint").groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + N_SCRIPTS, len(languages)))
    table[counts["at"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((N_SCRIPTS, 0), bool))
    likely = np.log((table[:BUCKETS] + 0.5) / (table[:BUCKETS].sum(0) + 0.5 * BUCKETS))
    scripts = table[BUCKETS:] >= SCRIPT_SHARE * table[BUCKETS:].sum(0)
    scripts[~scripts.any(1)] = True
    return Model(languages, (likely - likely.mean(1, keepdims=True)).astype(np.float32), scripts)


def _paths(emitted: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
    """The best language of each word; `docs` (ascending) tells each word's document.

    All documents advance together, a word at a time, the longest first, so
    that those still running are always the first rows.
    """
    counts = np.bincount(docs, minlength=n_docs)
    longest = np.argsort(-counts, kind="stable")
    rank = np.empty(n_docs, np.int64)
    rank[longest] = np.arange(n_docs)
    place = np.arange(len(docs)) - (np.cumsum(counts) - counts)[docs]
    order = np.lexsort((rank[docs], place))
    emitted, running = emitted[order], np.bincount(place)
    ends = np.cumsum(running)
    stay = np.empty(emitted.shape, bool)
    best = np.empty(len(order), np.int16)
    state = emitted[: running[0]].copy()
    at = running[0]
    best[:at] = state.argmax(1)
    for n in running[1:]:
        state = state[:n]
        switched = state.max(1, keepdims=True) - SWITCH
        np.greater_equal(state, switched, out=stay[at : at + n])
        state = np.maximum(state, switched) + emitted[at : at + n]
        best[at : at + n] = state.argmax(1)
        at += n
    labels = best.copy()
    for t in range(len(running) - 2, -1, -1):
        begin, after, n = ends[t] - running[t], ends[t], running[t + 1]
        following = labels[after : after + n]
        stays = stay[after : after + n][np.arange(n), following]
        labels[begin : begin + n] = np.where(stays, following, best[begin : begin + n])
    result = np.empty_like(labels)
    result[order] = labels
    return result


def _label(texts: list[str], model: Model) -> Iterator[dict]:
    nothing = {"lang": UNKNOWN, "score": 0.0, "spans": []}
    codes, begins, starts, ends, scripts = _words(texts)
    if not len(starts) or not model.languages:
        yield from (nothing for _ in texts)
        return
    buckets, first = _trigrams(codes, starts, ends)
    scores = np.column_stack([np.add.reduceat(column[buckets], first) for column in np.ascontiguousarray(model.scores.T)])
    scores[~model.scripts[scripts]] -= 100.0
    docs = np.searchsorted(begins, starts, side="right") - 1
    labels = _paths(scores, docs, len(texts))
    n = len(model.languages)
    letters = np.bincount(docs * n + labels, ends - starts, len(texts) * n).reshape(-1, n)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(labels) != 0) | (np.diff(docs) != 0)]))
    last = np.append(new[1:], len(labels)) - 1
    of_doc = np.searchsorted(docs[new], np.arange(len(texts) + 1))
    for i, begin in enumerate(begins):
        total = letters[i].sum()
        if not total:
            yield nothing
            continue
        spans = [{"lang": model.languages[labels[new[k]]], "start": int(starts[new[k]] - begin), "end": int(ends[last[k]] - begin)} for k in range(of_doc[i], of_doc[i + 1])]
        yield {"lang": model.languages[letters[i].argmax()], "score": float(letters[i].max() / total), "spans": spans}


def identify(docs: DataFrame, model: Broadcast, text: str = "text", into: str = "language") -> DataFrame:
    """Add each row's language, its share of the letters (score) and the spans in each language.

    Spans have code point offsets. Null texts and texts without letters are
    `und` with score 0 and no spans. Equal shares go to the language first in
    the alphabet. Rows are independent; a column named `into` is replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct({"lang": pa.string(), "start": pa.int32(), "end": pa.int32()})
        kind = pa.struct({"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(span)})
        for batch in batches:
            yield pa.array([row for _, texts in text_codes.groups(batch, GROUP_CHARS) for row in _label(texts, model.value)], kind)

    label = F.arrow_udf(run, "struct<lang: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>")
    return docs.withColumn(into, label(F.col(f"`{text}`")))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: a third of them, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language by a model learned from those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = spark.sparkContext.broadcast(fit(docs.where(~held_out())))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
