"""Documents that share most of their five-word shingles, by a chosen-path join.

A document's shingles are a set. Sets that are equal form one class. Every
run splits the classes into buckets by a randomly chosen shingle: similar
sets choose the same one about as often as they are similar. Buckets that are
still large are split again by the next choice; small ones are compared pair
by pair. Runs are repeated until a pair at the threshold is found with the
wanted probability even if each run had to split to the last level.

A pair is compared only in the first run that brings it together, and a
bucket whose members all met in an earlier run is left out. A group that no
choice can split, such as thousands of close copies, is cut into blocks, and
pairs of blocks go to different tasks. Pairs never leave their task: it
returns each member's number of links and the smallest member it hangs
together with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import codes as text_codes
from downfield.llm.components import LINKED, connected, if_small, linked_members, stored
from downfield.sources.tables import read_table
from downfield.workspace import new_run_dir

SHINGLE = 5
SIMILAR = 0.8
RECALL = 0.99
LEVELS = 3
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILAR**LEVELS))
# Buckets up to this size are compared at once; larger ones are split while levels are left.
SMALL_BUCKET = 64
BLOCK = 256
# Columns of the incidence matrix that are multiplied at a time.
SLICE = 8192

SEEDS = text_codes.mix(np.arange(1, RUNS * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's different shingles; a text of fewer words is one shingle, one without words has none."""
    codes, begins = text_codes.lower_codes(texts)
    starts, ends = text_codes.runs(codes)
    words = text_codes.word_hashes(codes, starts, ends)
    cuts = np.append(np.searchsorted(starts, begins), len(starts))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield np.unique(text_codes.shingles(words[a:b], min(SHINGLE, b - a))) if b > a else np.empty(0, np.uint64)


def _digest(shingles: np.ndarray) -> int:
    return int(text_codes.mix(np.array([text_codes.mix(shingles + np.uint64(7)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def sketches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its key, its set's digest, and the chosen path of each run: a key for every level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, paths = [], []
            for _, texts in text_codes.groups(batch.column(1)):
                for shingles in _sets(texts):
                    if not len(shingles):
                        digests.append(None)
                        paths.append(None)
                        continue
                    chosen = np.array([(shingles * seed).min() for seed in SEEDS]).reshape(RUNS, LEVELS)
                    for level in range(1, LEVELS):
                        chosen[:, level] = text_codes.mix(chosen[:, level] + text_codes.BASE * chosen[:, level - 1])
                    digests.append(_digest(shingles))
                    paths.append(chosen.ravel().view(np.int64))
            yield pa.record_batch([batch.column(0), pa.array(digests, pa.int64()), pa.array(paths, pa.list_(pa.int64()))], names=["key", "digest", "paths"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key bigint, digest bigint, paths array<bigint>")


def _buckets(classes: DataFrame) -> DataFrame:
    """Each class's bucket in each run: digest, run, bucket, members. Classes alone in a bucket are left out."""
    at = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.slice("paths", r * LEVELS + 1, LEVELS))).alias("run", "path")
    large, done = classes.select("digest", at), []
    for level in range(LEVELS):
        rows = large.withColumn("bucket", F.get("path", F.lit(level)))
        sizes = rows.groupBy("run", "bucket").agg(F.count("*").alias("members")).where("members > 1")
        sized = rows.join(sizes, ["run", "bucket"])
        last = level == LEVELS - 1
        done.append(sized.where(F.lit(last) | (F.col("members") <= SMALL_BUCKET)).select("digest", "run", "bucket", "members"))
        large = sized.where(F.col("members") > SMALL_BUCKET).select("digest", "run", "path")
    total = done[0]
    for more in done[1:]:
        total = total.unionByName(more)
    return total


def _new_meetings(buckets: DataFrame) -> DataFrame:
    """Buckets in which some members meet for the first time; each row with its class's buckets in all runs."""
    runs = F.sequence(F.lit(0), F.lit(RUNS - 1))
    own = buckets.groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("m"))
    own = own.select("digest", F.transform(runs, lambda r: F.coalesce(F.try_element_at("m", r), F.lit(0))).alias("met"))
    rows = buckets.join(own, "digest")
    together = [F.when((F.min(F.get("met", F.lit(r))) == F.max(F.get("met", F.lit(r)))) & (F.min(F.get("met", F.lit(r))) != 0), F.lit(r)) for r in range(RUNS)]
    first = rows.groupBy("run", "bucket").agg(F.least(*together).alias("first")).where("first = run").drop("first")
    return rows.join(first, ["run", "bucket"])


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links within a block of a bucket, or between two blocks."""
    run, _, low, high = (x.as_py() for x in key)
    digests, sizes, blocks = (table.column(c).to_numpy() for c in ("digest", "copies", "block"))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    keep = shared[token]
    owner, column = owner[keep], column[token[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), SLICE):
        a, b = np.searchsorted(column, [first, first + SLICE])
        incidence = np.zeros((len(sets), min(SLICE, int(shared.sum()) - first)), np.float32)
        incidence[owner[a:b], column[a:b] - first] = 1
        common += incidence @ incidence.T
    links = common >= SIMILAR * (lengths[:, None] + lengths[None, :] - common) - 1e-3
    np.fill_diagonal(links, False)
    if low != high:
        links &= blocks[:, None] != blocks[None, :]
    met = np.array(table.column("met").to_pylist(), np.int64)
    for earlier in range(run):
        links &= (met[:, None, earlier] != met[None, :, earlier]) | (met[:, None, earlier] == 0)
    return linked_members(digests, links, sizes)


def join_near_copies(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group near copies: key, class_id (smallest key of the group), n_links and kept (key = class_id) for each row.

    Links join different texts with a shingle similarity of SIMILAR or more,
    and equal sets of shingles; n_links counts the other documents linked
    directly. Null and empty texts link with nothing. Rows that repeat a key
    get a row each; a null key never becomes a class_id unless the whole group
    has none. Intermediate results go below `folder`.
    """
    drawn = stored(sketches(docs, key, text), f"{folder}/sketches")
    some = drawn.where("digest is not null")
    classes = some.groupBy("digest").agg(F.count("*").alias("copies"), F.min("key").alias("example"), F.first("paths").alias("paths"))
    classes = stored(classes, f"{folder}/classes")
    buckets = stored(_buckets(classes), f"{folder}/buckets")
    meetings = stored(_new_meetings(buckets), f"{folder}/meetings")

    wanted = stored(meetings.select("digest").distinct().join(classes.drop("paths"), "digest"), f"{folder}/wanted")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_codes.groups(batch.column(0)):
                found = [x for x in _sets(texts) if len(x)]
                yield pa.record_batch([pa.array(map(_digest, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], names=["digest", "shingles"])

    examples = if_small(wanted.select("example"))
    texts = docs.join(examples, docs[key].eqNullSafe(examples["example"]), "left_semi").select(F.col(text).alias("text"))
    shingles = texts.mapInArrow(sets, "digest bigint, shingles binary").dropDuplicates(["digest"])
    members = meetings.join(wanted.select("digest", "copies"), "digest").join(shingles, "digest")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    members = members.withColumn("block", F.pmod(F.xxhash64("digest"), blocks).cast("int"))
    others = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    dealt = members.select("digest", "copies", "run", "bucket", "met", "shingles", "block", others)
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    found = stored(dealt.groupBy("run", "bucket", "low", "high").applyInArrow(_compare, LINKED), f"{folder}/found")

    groups = connected(found, f"{folder}/groups")
    links = found.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("links"))
    of_class = classes.select("digest", "copies").join(groups.withColumnRenamed("node", "digest"), "digest", "left").join(links, "digest", "left")
    of_class = of_class.select("digest", F.coalesce("component", "digest").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = stored(drawn.select("key", "digest").join(of_class, "digest", "left"), f"{folder}/rows")
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("key").alias("class_id"))
    result = rows.join(smallest, "component", "left").select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return result.withColumn("kept", F.col(key).eqNullSafe(F.col("class_id")))


def drop_near_copies(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of near copies, and every document that is in none.

    Rows that repeat both key and text count as one document and leave one
    row. Rows without a key cannot be told apart and all stay.
    """
    rows = stored(join_near_copies(docs, folder, key, text), f"{folder}/decided")
    ids = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("kept").alias("any_kept"), F.count("*").alias("n"))
    odd = stored(ids.where("not any_kept or n > 1"), f"{folder}/odd").withColumnRenamed(key, "_key")
    once = docs.join(if_small(odd), docs[key] == odd["_key"], "left_anti")
    repeated = if_small(odd.where("any_kept"))
    return once.unionByName(docs.join(repeated, docs[key] == repeated["_key"], "left_semi").dropDuplicates([key, text]))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and its number of links."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return join_near_copies(docs, new_run_dir(spark, "near-copies"))
