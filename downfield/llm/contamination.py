"""Benchmark items that leaked into documents.

Items are fingerprinted in overlapping windows of about their own size (the
largest power of two of words that fits) and in small ones (the largest that
fits twice, but eight at most). A changed word takes five shingles away, so an item that keeps four fifths of them has a stretch of
unchanged words that is long enough to hold a window. Every window of those
sizes in every document gets a fingerprint too (SimHash: the majority of the
words' hash bits). Fingerprints are indexed in four blocks; two that differ in
at most three bits have an equal block, so none within that radius is missed.
What the index finds is then compared exactly: the share of the item's
five-word shingles that stand there, weighted by how few items hold each. An
item of fewer than five words is one shingle, so it is found word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import codes as text_codes
from downfield.llm.components import stored
from downfield.sources.tables import read_table
from downfield.workspace import new_run_dir

SHINGLE = 5
SIMILAR = 0.8
RADIUS = 3
LEAST_WINDOW, MOST_WINDOW = 4, 8
# Documents meet the items in blocks of this many, which bounds what is broadcast.
ITEMS_PER_BLOCK = 50_000

MATCH = "struct<item_id: bigint, start_word: int, similarity: double>"


@dataclass
class Items:
    """Benchmark items, and the fingerprints of their windows by size."""

    ids: list[int]
    lengths: np.ndarray
    shingles: list[np.ndarray]
    weights: list[np.ndarray]
    shingle_sizes: list[int]
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # size: fingerprint, item, offset
    blocks: dict[int, list[tuple[np.ndarray, np.ndarray]]]  # size: for each block, windows by its value and where each value begins


def _fingerprints(words: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size (a power of two), the SimHash of the window that starts at each word."""
    sums, size = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1), 1
    while len(sums) and size <= max(sizes, default=0):
        if size in sizes:
            yield size, np.packbits(sums > size // 2, axis=1).view(np.uint64).ravel()
        if 2 * size > np.iinfo(sums.dtype).max:
            sums = sums.astype(np.uint32)
        # Two neighbouring windows make up the one of twice the size.
        sums = sums[:-size] + sums[size:]
        size *= 2


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and where each text's words begin (one more at the end)."""
    codes, begins = text_codes.lower_codes(texts)
    starts, ends = text_codes.runs(codes)
    return text_codes.word_hashes(codes, starts, ends), np.append(np.searchsorted(starts, begins), len(starts))


def _shingles(words: np.ndarray, sizes: list[int]) -> np.ndarray:
    """The different shingles of all these sizes."""
    return np.unique(np.concatenate([np.empty(0, np.uint64), *(text_codes.shingles(words, size) for size in sizes)]))


def prepare_items(rows: list[tuple[int, str]], holders: tuple[np.ndarray, np.ndarray] | None = None) -> Items:
    """Index items given as (id, text). Items without an id or a word are left out.

    `holders` has all their shingles in order, and how many items of the
    whole benchmark hold each; without it, the rows are the whole benchmark.
    """
    ids, lengths, shingles, found = [], [], [], {}
    for item, text in rows:
        words, _ = _words([text or ""])
        if item is None or not len(words):
            continue
        size = 2 ** int(np.log2(min(len(words), MOST_WINDOW, max(LEAST_WINDOW, len(words) // 2))))
        for width, prints in _fingerprints(words, [size, 2 ** int(np.log2(len(words)))]):
            for offset in {*range(0, len(prints), max(1, width // 2)), len(prints) - 1}:
                found.setdefault(width, []).append((prints[offset], len(ids), offset))
        ids.append(item)
        lengths.append(len(words))
        shingles.append(_shingles(words, [min(SHINGLE, len(words))]))
    held, counts = holders or np.unique(np.concatenate([np.empty(0, np.uint64), *shingles]), return_counts=True)
    weights = [1.0 / counts[np.searchsorted(held, x)] for x in shingles]
    windows = {size: (np.array([x[0] for x in w], np.uint64), *(np.array([x[k] for x in w]) for k in (1, 2))) for size, w in found.items()}
    blocks = {}
    for size, (prints, _, _) in windows.items():
        values = prints.view(np.uint16).reshape(-1, 4)
        blocks[size] = [(order := np.argsort(values[:, k], kind="stable"), np.searchsorted(values[order, k], np.arange(2**16 + 1))) for k in range(4)]
    return Items(ids, np.array(lengths), shingles, weights, sorted({min(SHINGLE, n) for n in lengths}), windows, blocks)


def _near(prints: np.ndarray, items: Items, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (text window, item window) whose fingerprints differ in at most RADIUS bits."""
    values, pairs = prints.view(np.uint16).reshape(-1, 4), []
    for k, (order, begins) in enumerate(items.blocks[size]):
        first, n = begins[values[:, k]], np.diff(begins)[values[:, k]]
        at = np.flatnonzero(n)
        n = n[at]
        which = np.repeat(at, n)
        place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at], n)
        other = order[place]
        close = np.bitwise_count(prints[which] ^ items.windows[size][0][other]) <= RADIUS
        pairs.append((which[close], other[close]))
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True))


def _possible(words: np.ndarray, which: np.ndarray, items: Items) -> np.ndarray:
    """Those of the items `which` whose shingles stand in the text often enough, wherever that is.

    Many items may share a wording, so all are looked at together.
    """
    sizes = np.array([len(items.shingles[i]) for i in which])
    held = np.isin(np.concatenate([items.shingles[i] for i in which]), _shingles(words, items.shingle_sizes))
    weights, begins = np.concatenate([items.weights[i] for i in which]), np.cumsum(sizes) - sizes
    # Sums in another order may differ in their last digits.
    return which[np.add.reduceat(weights * held, begins) >= (SIMILAR - 1e-9) * np.add.reduceat(weights, begins)]


def _matches(texts: list[str], items: Items) -> list[dict[int, tuple[float, int]]]:
    """For each text the items in it, each with its best similarity and where it starts."""
    words, begins = _words(texts)
    found: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
    for size, prints in _fingerprints(words, list(items.windows)):
        at, window = _near(prints, items, size)
        _, item, offset = (x[window] for x in items.windows[size])
        doc = np.searchsorted(begins, at, side="right") - 1
        inside = at + size <= begins[doc + 1]
        places = np.unique(np.column_stack([doc, item, at - offset])[inside], axis=0)
        for d in np.unique(places[:, 0]):
            here = places[np.searchsorted(places[:, 0], d) : np.searchsorted(places[:, 0], d, side="right")]
            possible = _possible(words[begins[d] : begins[d + 1]], np.unique(here[:, 1]), items)
            for _, i, start in here[np.isin(here[:, 1], possible)]:
                # Insertions may have moved the rest of the item, so a little more is compared on both sides.
                spare = items.lengths[i] // 4
                low, high = max(begins[d], start - spare), min(begins[d + 1], start + items.lengths[i] + spare)
                shared = np.isin(items.shingles[i], text_codes.shingles(words[low:high], min(SHINGLE, items.lengths[i])))
                similarity = float(items.weights[i][shared].sum() / items.weights[i].sum())
                if similarity >= SIMILAR:
                    found[d][i] = max(found[d].get(i, (0.0, 0)), (similarity, -int(max(0, start - begins[d]))))
    return found


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different shingles of each item (block, text), with its block."""
    for batch in batches:
        for block, text in zip(batch.column(0), batch.column(1), strict=True):
            words, _ = _words([text.as_py() or ""])
            found = _shingles(words, [min(SHINGLE, max(1, len(words)))]).view(np.int64)
            yield pa.record_batch([pa.array(np.full(len(found), block.as_py()), pa.int32()), pa.array(found)], names=["block", "shingle"])


def _item_blocks(benchmark: DataFrame, folder: str) -> Iterator[Broadcast]:
    """The items in broadcast blocks of bounded size, weighted over the whole benchmark."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.where("item_id is not null").select("item_id", "text")
    blocks = math.ceil(items.count() / ITEMS_PER_BLOCK)
    if blocks <= 1:
        yield context.broadcast(prepare_items([tuple(row) for row in items.collect()]))
        return
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("int")
    items = stored(items.withColumn("block", number), f"{folder}/items")
    shingles = stored(items.select("block", "text").mapInArrow(_item_shingles, "block int, shingle bigint"), f"{folder}/shingles")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks"))
    counts = stored(counts.select("shingle", "n", F.explode("blocks").alias("block")), f"{folder}/counts")
    for block in range(blocks):
        held = counts.where(F.col("block") == block).select("shingle", "n").toArrow()
        shingle, n = held.column("shingle").to_numpy().view(np.uint64), held.column("n").to_numpy()
        order = np.argsort(shingle)
        rows = items.where(F.col("block") == block).select("item_id", "text").collect()
        yield context.broadcast(prepare_items([tuple(row) for row in rows], (shingle[order], n[order])))


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leaks") -> DataFrame:
    """Add the benchmark items that each row's whole text contains, with their place and similarity.

    `benchmark` has item_id and text. Null and empty texts contain nothing.
    Rows are independent: repeated rows and null keys stay as they are. A
    column named `into` is replaced. A benchmark of several blocks is searched
    block by block, and the rows are stored after each.
    """

    def searcher(items: Broadcast) -> F.Column:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.list_(pa.struct({"item_id": pa.int64(), "start_word": pa.int32(), "similarity": pa.float64()}))
            for batch in batches:
                found = [x for _, texts in text_codes.groups(batch) for x in _matches(texts, items.value)]
                yield pa.array([[{"item_id": items.value.ids[i], "start_word": -at, "similarity": s} for i, (s, at) in sorted(x.items())] for x in found], kind)

        return F.arrow_udf(run, f"array<{MATCH}>")(F.col(f"`{text}`"))

    folder, found, last = new_run_dir(docs.sparkSession, "benchmark"), docs, None
    for number, items in enumerate(_item_blocks(benchmark, folder)):
        if last:
            found = stored(found, f"{folder}/found-{number}")
            last.unpersist()
        found = found.withColumn(into, F.concat(into, searcher(items)) if last else searcher(items))
        last = items
    return found


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: one row per document and item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
