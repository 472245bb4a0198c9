"""Passages that occur again, in the same document or another one, by content-defined chunks.

A rolling hash over the last few bytes decides where a chunk ends (a gear
hash: every byte shifts the state and adds its own random number). As only
the text itself decides, the same passage falls into the same chunks wherever
it stands, and an insertion changes no more than the chunks around it. Chunks
are compared by digest. Neighbouring repeated chunks make up a passage; short
ones, such as a common line, are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.codes import mix
from downfield.sources.tables import read_table

# Chunks have this many bytes on average and at most MOST; a cut needs LEAST bytes without another one before it.
AVERAGE, LEAST, MOST = 24, 8, 256
# Repeated chunks count from this many bytes in a row on: about twenty words.
PASSAGE = 90
GROUP_BYTES = 2_000_000

# The state has 16 bits, so it depends on the last 16 bytes.
GEAR = (mix(np.arange(256, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def cuts(text: np.ndarray) -> np.ndarray:
    """Where chunks end in some bytes; the end of the bytes is always one."""
    state = GEAR[text]
    for step in (1, 2, 4, 8):
        # With the state of the bytes before it, each state covers twice as many bytes.
        state[step:] = state[step:] + (state[:-step] << np.uint16(step))
    ends = np.flatnonzero(state < 2**16 // AVERAGE) + 1
    ends = ends[np.diff(ends, prepend=-LEAST) >= LEAST]
    edges = np.unique(np.concatenate([[0], ends, [len(text)]]))
    gaps = np.diff(edges)
    pieces = -(-gaps // MOST)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(edges[:-1], pieces) + within * MOST, len(text))[1:] if len(text) else np.empty(0, np.int64)


def _places(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where each chunk stands: its start, but a stretch of one repeated byte is a single place."""
    stretches = np.concatenate([[0], np.flatnonzero(text[1:] != text[:-1]) + 1])
    begin = stretches[np.searchsorted(stretches, end - 1, side="right") - 1]
    return np.minimum(begin, start)


def chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All chunks of all texts: key, start, end and place in bytes, and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, starts, ends, at, digests, size = [], [], [], [], [], 0
            for i, value in enumerate(batch.column(1)):
                data = (value.as_py() or "").encode("utf-8", "surrogatepass")
                codes = np.frombuffer(data, np.uint8)
                end = cuts(codes)
                start = np.concatenate([[0], end[:-1]]) if len(end) else end
                owners.append(np.full(len(end), i))
                starts.append(start)
                ends.append(end)
                at.append(_places(codes, start, end))
                digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)]
                size += len(data)
                if size >= GROUP_BYTES or i == batch.num_rows - 1:
                    keys = batch.column(0).take(pa.array(np.concatenate(owners)))
                    places = [pa.array(np.concatenate(x), pa.int32()) for x in (starts, ends, at)]
                    yield pa.record_batch([keys, *places, pa.array(np.array(digests, np.uint64).view(np.int64))], names=["key", "start", "end", "place", "digest"])
                    owners, starts, ends, at, digests, size = [], [], [], [], [], 0

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key bigint, start int, end int, place int, digest bigint")


def find_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = PASSAGE) -> DataFrame:
    """Documents with passages that occur again, in themselves or in others, one row each.

    `passages` lists them as start, end (bytes of the UTF-8 text) and first:
    whether this is the first place of all, by key and start, so that keeping
    only those leaves one copy of each. `n_bytes` and `n_spare`
    count the bytes of all and of those that are not first. Documents without
    such passages have no row. Rows with equal keys (null is one, and the
    smallest) count as one document and share a row, so repeated rows are no
    repeats.
    """
    pieces = chunks(docs, key, text)
    # Null keys need a place in the order, which min() does not give them.
    here = F.struct("key", "place")
    seen = pieces.groupBy("digest").agg(F.min(here).alias("low"), F.max(here).alias("high"))
    repeated = seen.where(~F.col("low").eqNullSafe(F.col("high"))).select("digest", F.col("low").alias("holder"))
    found = pieces.join(repeated, "digest").select("key", "start", "end", here.eqNullSafe(F.col("holder")).alias("first"))
    rows = found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end", "first"))).alias("parts"))

    passage = "struct<start: int, end: int, first: boolean>"

    def merge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "first": pa.bool_()}))
        for batch in batches:
            merged = []
            for parts in batch:
                runs: list[list[dict]] = []
                for part in parts.as_py():
                    if runs and runs[-1][-1]["end"] == part["start"]:
                        runs[-1].append(part)
                    else:
                        runs.append([part])
                kept: list[dict] = []
                for run in runs:
                    if run[-1]["end"] - run[0]["start"] >= least:
                        for part in run:
                            if kept and kept[-1]["end"] == part["start"] and kept[-1]["first"] == part["first"]:
                                kept[-1] = kept[-1] | {"end": part["end"]}
                            else:
                                kept.append(part)
                merged.append(kept)
            yield pa.array(merged, kind)

    rows = rows.select(F.col("key").alias(key), F.arrow_udf(merge, f"array<{passage}>")("parts").alias("passages")).where(F.size("passages") > 0)
    total = lambda spans: F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return rows.select(key, "passages", total(F.col("passages")).alias("n_bytes"), total(F.filter("passages", lambda x: ~x["first"])).alias("n_spare"))


def without_spare_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every passage that is not the first of its kind out of the texts; rows and other columns stay."""

    def cut(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for some, spans in texts:
            kept = []
            for value, parts in zip(some, spans, strict=True):
                data = value.as_py()
                if data is not None and parts.as_py():
                    data, at, left = data.encode("utf-8", "surrogatepass"), 0, []
                    for part in parts.as_py():
                        if not part["first"]:
                            left.append(data[at : part["start"]])
                            at = part["end"]
                    data = b"".join([*left, data[at:]]).decode("utf-8", "ignore")
                kept.append(data)
            yield pa.array(kept, pa.string())

    spans = passages.select(F.col(key).alias("_key"), F.col("passages").alias("_passages"))
    joined = docs.join(spans, docs[key].eqNullSafe(spans["_key"]), "left")
    return joined.withColumn(text, F.arrow_udf(cut, "string")(F.col(text), F.col("_passages"))).drop("_key", "_passages")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with passages that occur again, and where they stand."""
    return find_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
