"""Words that stand together more often than apart, counted over the whole corpus.

A phrase that is frequent in the corpus must be frequent in at least one of a
few shards, at a support lowered to the shard's share. So every shard is mined
for all lengths first, what is frequent in any shard becomes a candidate, and
candidates alone are then counted everywhere. Shards are parts of the corpus,
not of the cluster: each is mined by all tasks together.

While mining, phrases are known by 64-bit hashes, which can only add
candidates. What is frequent reaches the tasks as a filter of fixed size: bits
that are set by chance cost time, never a phrase. Final counts are those of the
phrases' own words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.llm.codes import BASE, SpanHashes, mix
from downfield.llm.components import stored
from downfield.sources.tables import read_table
from downfield.workspace import new_run_dir

SUPPORT, LONGEST = 30, 4
# A shard holds a fifth of the texts, so a fifth of the support is enough in one of them.
SHARDS = 5
TOP = 2000
# A phrase goes if a longer one holds it in at least this share of its places.
COVERED = (80, 100)
SCALE = 2_000_000
UNKNOWN = "und"

ENDS, GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
# Texts are handled in groups of about this many bytes.
GROUP_BYTES = 1_000_000
# The filter has 2^27 bits (16 MB), whatever the corpus; Spark builds it from bitmaps of 2^15.
FILTER_BITS, BITMAP = 27, 15


def _flags(of: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(of)] = True
    return flags


IS_END, IS_GAP = _flags(ENDS), _flags(GAPS)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Phrases:
    """The words of some texts that end with a line end each, as one run of bytes with a single blank after each word."""

    def __init__(self, texts: pa.Array, salts: np.ndarray):
        texts = texts.cast(pa.large_string())
        offsets, data = (np.frombuffer(b, t) for b, t in zip(texts.buffers()[1:], ("<i8", np.uint8), strict=True))
        offsets = offsets[texts.offset : texts.offset + len(texts) + 1]
        data = LOWER[data[offsets[0] : offsets[-1]]]
        end = IS_END[data]
        inside = ~(end | IS_GAP[data])
        last = inside[:-1] & ~inside[1:]
        first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        keep = inside.copy()
        keep[1:] |= last
        self.bytes = np.where(inside, data, 32).astype(np.uint8)[keep]
        place = np.cumsum(keep) - 1
        self.starts, self.ends = place[first], place[np.flatnonzero(last)] + 1
        self.piece = np.cumsum(end)[first]
        self.text = np.searchsorted(offsets - offsets[0], first, "right") - 1
        self.words = SpanHashes(self.bytes).of(self.starts, self.ends) if len(first) else np.empty(0, np.uint64)
        self.salt = mix(salts.astype(np.int64).view(np.uint64))[self.text]

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every `size` words that follow each other within a piece: the first word's number and the hash."""
        n = max(0, len(self.words) - size + 1)
        at = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :][:n])
        total = self.salt[at]
        for k in range(size):
            total = total * BASE + self.words[at + k]
        return at, mix(total)

    def strings(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases that start at those words."""
        starts, ends = self.starts[at], self.ends[at + size - 1]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        data = self.bytes[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(data))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of text, salt and more in groups of bounded size."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(0)).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // GROUP_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def _found(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(len(bits) * 8 - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _filter(hashes: DataFrame) -> Broadcast:
    """A bit for each hash of the only column, sent to all tasks; its size is fixed."""
    place = F.col(hashes.columns[0]).bitwiseAND(2**FILTER_BITS - 1)
    parts = hashes.groupBy(F.shiftright(place, BITMAP).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(2**BITMAP - 1)).alias("bits"))
    bits = np.zeros((2 ** (FILTER_BITS - BITMAP), 2**BITMAP // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits.ravel())


def _in_shard(hashes: np.ndarray, shard: np.ndarray) -> np.ndarray:
    return mix(hashes + shard.astype(np.uint64))


def _mined(texts: DataFrame, sizes: tuple[int, ...], support: int, known: Broadcast | None) -> DataFrame:
    """Phrases of these sizes that are frequent in a shard: their hash there (local) and in the corpus (phrase).

    With `known`, only phrases all of whose pairs of words are frequent in the same shard are looked at.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches):
            phrases = Phrases(batch.column(0), batch.column(1).to_numpy())
            shard = batch.column(2).to_numpy()
            if known is not None:
                at, pairs = phrases.hashes(2)
                frequent = np.zeros(len(phrases.words), bool)
                frequent[at] = _found(_in_shard(pairs, shard[phrases.text[at]]), known.value)
            for size in sizes:
                at, hashes = phrases.hashes(size)
                if known is not None:
                    able = np.logical_and.reduce([frequent[at + k] for k in range(size - 1)])
                    at, hashes = at[able], hashes[able]
                local, first, count = np.unique(_in_shard(hashes, shard[phrases.text[at]]), return_index=True, return_counts=True)
                yield pa.record_batch([local.view(np.int64), hashes[first].view(np.int64), count], names=["local", "phrase", "count"])

    counts = texts.mapInArrow(mine, "local bigint, phrase bigint, count bigint")
    return counts.groupBy("local").agg(F.min("phrase").alias("phrase"), F.sum("count").alias("count")).where(F.col("count") >= support).drop("count")


def _counted(texts: DataFrame, candidates: Broadcast) -> DataFrame:
    """Exact counts of all candidates by lang; the empty phrase counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches):
            phrases = Phrases(batch.column(0), batch.column(1).to_numpy())
            langs = batch.column(3).cast(pa.large_string())
            words = np.bincount(phrases.text, minlength=batch.num_rows)
            yield pa.record_batch([langs, pa.array([""] * batch.num_rows, pa.large_string()), words], names=["lang", "phrase", "count"])
            for size in range(1, LONGEST + 1):
                at, hashes = phrases.hashes(size)
                some = _found(hashes, candidates.value)
                at, hashes = at[some], hashes[some]
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                at = at[first]
                yield pa.record_batch([langs.take(pa.array(phrases.text[at])), phrases.strings(at, size), counts], names=["lang", "phrase", "count"])

    return texts.mapInArrow(count, "lang string, phrase string, count bigint").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def count_phrases(docs: DataFrame, folder: str, text: str = "text", lang: str = "lang", support: int = SUPPORT) -> DataFrame:
    """All phrases of up to LONGEST words with at least `support` places in texts of one lang: lang, phrase, count.

    A-Z are lower-cased; words are parted by blanks and tabs, and phrases never
    cross a mark of ENDS or a text's end. Words are joined by single blanks.
    The empty phrase has the number of all words of that lang. A null text is
    empty, a null lang is UNKNOWN, repeated rows count each. An empty table has
    no phrases. Intermediate results go below `folder`.
    """
    lang = F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(UNKNOWN))
    text = F.concat(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit("\n"))
    texts = docs.select(text.alias("text"), F.xxhash64(lang).alias("salt"), F.pmod(F.xxhash64(text), F.lit(SHARDS)).alias("shard"), lang.alias("lang"))
    local = math.ceil(support / SHARDS)
    short = stored(_mined(texts, (1, 2), local, None), f"{folder}/short")
    long = stored(_mined(texts, tuple(range(3, LONGEST + 1)), local, _filter(short.select("local"))), f"{folder}/long")
    counts = _counted(texts, _filter(short.union(long).select("phrase")))
    return stored(counts.where((F.col("count") >= support) | (F.col("phrase") == "")), f"{folder}/counts")


def _part(words: str, first, length) -> F.Column:
    return F.array_join(F.slice(words, first, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two or more words with their weakest cut: lang, phrase, a, l, r, score.

    a, l and r are the places of the phrase and of its two parts; the score is
    SCALE a / (l + r), rounded down. Phrases mostly held by a longer one are
    left out. `counts` is a result of count_phrases.
    """
    split = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1").withColumnRenamed("count", "a")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", F.lit(1), F.col("k")).alias("left"), _part("words", F.col("k") + 1, F.col("size")).alias("right"))
    of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    whole = lambda name: f"cast({name} as decimal(19, 0))"
    cuts = cuts.withColumn("score", F.expr(f"{SCALE} * {whole('a')} div ({whole('l')} + {whole('r')})"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")

    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _part("words", i, n))))
    held = split.where("size > 2").select("lang", F.explode(places).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    share, of_all = COVERED
    covered = held.join(scored.select("lang", "phrase", "a"), ["lang", "phrase"]).where(F.expr(f"{of_all} * {whole('longer')} >= {share} * {whole('a')}"))
    return scored.join(covered.select("lang", "phrase"), ["lang", "phrase"], "left_anti")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each lang whose words belong together most."""
    counts = count_phrases(read_table(spark, data_dir, "documents").select("text", "lang"), new_run_dir(spark, "collocations"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
    words = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
