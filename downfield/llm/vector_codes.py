"""Vectors compressed to one byte for each of four parts.

Each part has a codebook of 256 entries, improved by Lloyd's method: parts go
to their nearest entry, entries move to the mean of their parts. Every task
arranges its vectors in cover trees once. A tree hands whole groups of parts
to an entry by the triangle inequality and adds them up from running totals;
only groups between entries are looked at more closely. Each round sends the
codebooks out and gets sums per entry back, whose number is fixed. All
arithmetic is in whole numbers, so results don't depend on how the vectors
are dealt to tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.components import stored
from downfield.llm.cover_tree import CoverTree
from downfield.sources.tables import read_table
from downfield.workspace import new_run_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Components in one set of trees, which bounds a task's memory.
TREE_COMPONENTS = 500_000

TREE = "struct<vectors: binary, order: binary, nodes: binary, radius: binary>"


def _whole(column: pa.Array, dims: int) -> np.ndarray:
    """Components as whole numbers; extreme ones are cut off so that no squared distance exceeds 64 bits."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    most = math.isqrt(2**60 // dims)
    return np.floor(np.clip(values, -most, most) * SCALE).clip(-most, most).astype(np.int64)


def _cuts(dims: int) -> list[int]:
    return [i * dims // PARTS for i in range(PARTS + 1)]


def _trees(row: dict, dims: int) -> list[CoverTree]:
    widths = np.diff(_cuts(dims))
    read = lambda x, kind="<i8": np.frombuffer(x, kind)
    return [CoverTree(read(t["vectors"]).reshape(len(read(t["order"])), w), read(t["order"]), read(t["nodes"]).reshape(-1, 4), read(t["radius"], "<f8")) for t, w in zip(row["trees"], widths, strict=True)]


def _planted(vectors: DataFrame, dims: int) -> DataFrame:
    """Sets of up to TREE_COMPONENTS / dims rows, each with a tree per part."""
    size = max(1, TREE_COMPONENTS // dims)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                whole, cuts = _whole(some.column(1), dims), _cuts(dims)
                trees = [CoverTree.build(np.ascontiguousarray(whole[:, a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
                trees = [{k: getattr(t, k).tobytes() for k in ("vectors", "order", "nodes", "radius")} for t in trees]
                rows = pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some.column(0))
                kind = pa.list_(pa.struct({k: pa.binary() for k in ("vectors", "order", "nodes", "radius")}))
                yield pa.record_batch([rows, pa.array([trees], kind)], names=["rows", "trees"])

    kind = vectors.schema["row"].dataType.simpleString()
    return vectors.mapInArrow(plant, f"rows array<{kind}>, trees array<{TREE}>")


def _moved(planted: DataFrame, books: list[np.ndarray], dims: int) -> list[np.ndarray]:
    """One round: every entry becomes the mean of the parts nearest to it, rounded down."""
    sent = planted.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for part, (tree, book) in enumerate(zip(_trees(row, dims), sent.value, strict=True)):
                    start, end, entry = tree.nearest(book).T
                    # The last column counts the parts.
                    totals = np.zeros((len(book), book.shape[1] + 1), np.int64)
                    np.add.at(totals, entry, np.column_stack([tree.sums[end] - tree.sums[start], end - start]))
                    entries, places = totals.nonzero()
                    yield pa.record_batch([np.full(len(entries), part), entries, places, totals[entries, places]], names=["part", "entry", "place", "total"])

    sums = planted.select("trees").mapInArrow(add, "part bigint, entry bigint, place bigint, total bigint")
    totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
    # At most one row for each component of the codebooks.
    for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toLocalIterator():
        totals[row["part"]][row["entry"], row["place"]] = row["total"]
    return [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b) for t, b in zip(totals, books, strict=True)]


def _encoded(planted: DataFrame, books: list[np.ndarray], dims: int) -> DataFrame:
    sent = planted.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["trees"]).to_pylist()):
                rows = batch.column(0).slice(i, 1).flatten()
                codes, errors = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
                for part, (tree, book) in enumerate(zip(_trees(row, dims), sent.value, strict=True)):
                    start, end, entry = (x := tree.nearest(book))[x[:, 0].argsort()].T
                    entry = np.repeat(entry, end - start)
                    codes[tree.order, part] = entry
                    errors[tree.order] += ((tree.vectors - book[entry]) ** 2).sum(1)
                yield pa.record_batch([rows, pa.array([x.tobytes() for x in codes], pa.binary()), errors], names=["row", "code", "error"])

    kind = planted.schema["rows"].dataType.elementType.simpleString()
    return planted.mapInArrow(encode, f"row {kind}, code binary, error bigint")


def compress_vectors(vectors: DataFrame, folder: str, key: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """Replace each vector by its `code` (a byte per part) and `error`, and return the codebooks as well.

    Components are taken as whole numbers of 1/1024, rounded down. The
    codebooks start with the vectors of the 256 smallest keys; `error` is the
    squared distance to the entries that the code names. Rows whose vector is
    null, empty, holds null or non-finite components, or has another length
    than that of the smallest key are dropped. Repeated rows and keys are
    encoded each. Lengths that are no multiple of four give parts of nearly
    equal length. An empty table has empty codebooks. Other columns stay,
    except those named code or error. Intermediate results go below `folder`.
    """
    e = F.col(f"`{embedding}`").cast("array<double>")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(e) > 0)
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in (embedding, "code", "error")]
    rows = vectors.where(finite).select(F.struct(*others).alias("row"), e.alias("embedding"))
    first = rows.orderBy(F.asc_nulls_last(F.col("row")[key]), "embedding").limit(ENTRIES).select("embedding").toArrow().column(0).combine_chunks()
    dims = len(first[0]) if len(first) else PARTS
    first = _whole(first.filter(pa.compute.equal(pa.compute.list_value_length(first), dims)), dims)
    books = [first[:, a:b] for a, b in zip(_cuts(dims), _cuts(dims)[1:], strict=False)]

    planted = stored(_planted(rows.where(F.size("embedding") == dims), dims), f"{folder}/trees")
    for _ in range(ROUNDS):
        books = _moved(planted, books, dims)
    return _encoded(planted, books, dims).select("row.*", "code", "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with the same label."""
    folder = new_run_dir(spark, "vector-codes")
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"), folder)
    codes = stored(codes, f"{folder}/codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    found = codes.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
