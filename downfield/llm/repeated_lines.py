"""Lines that occur again, word for word or with a few characters changed.

Equal lines are found by digest. Near ones are found by segments: a line that
is cut into one segment more than the edits allowed keeps at least one of
them whole, shifted by as many places at most. So every line is entered under
its own segments and under those substrings that may be a segment of a line
as long or slightly shorter; lines that meet under an entry are compared. The
edit distance is followed only within the band of diagonals that the allowed
edits can reach, all diagonals at once as bits of a number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import codes as text_codes
from downfield.llm.components import connected, if_small, stored
from downfield.llm.near_copies import join_near_copies
from downfield.sources.tables import read_table
from downfield.workspace import new_run_dir

EDITS = 2
# Shorter lines count as the same only if they are equal.
LEAST_CHARS = 20
# Lines under one entry are compared in blocks of this many.
BLOCK = 256
# Pairs of characters are counted in this many bins to tell clearly different lines apart.
PAIR_BINS = 64
# So few lines are compared at once, without counting first.
FEW = 8
# Documents of which repeated lines make up this share may be copies as a whole.
WHOLE_COPY = 0.5
# What they are copies of has the same lines, so that these make up this share of it at least, with room for longer texts.
ORIGINAL = 0.3


def within_edits(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether at most `edits` characters need be inserted, deleted or replaced to turn a into b."""
    shift = len(b) - len(a)
    if abs(shift) > edits:
        return False
    # Bit edits + d of reached[e] stands for b being d characters ahead of a, after at most e edits.
    everywhere = (1 << (2 * edits + 1)) - 1
    reached = [(2 << e) - 1 << edits for e in range(edits + 1)]
    for i, character in enumerate(a):
        same = 0
        for d in range(max(-edits, -i), min(edits, len(b) - 1 - i) + 1):
            if b[i + d] == character:
                same |= 1 << (edits + d)
        before, reached[0] = reached[0], reached[0] & same
        for e in range(1, edits + 1):
            now = ((reached[e] & same) | before | (before >> 1) | (reached[e - 1] << 1)) & everywhere
            before, reached[e] = reached[e], now
        if not reached[edits]:
            return False
    return bool(reached[edits] >> (edits + shift) & 1)


def _entries(lines: list[str], edits: int = EDITS) -> np.ndarray:
    """For each line (a column) the keys under which it meets others."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    begins = np.cumsum(lengths) - lengths
    spans, keys = text_codes.SpanHashes(codes), []
    for shorter in range(edits + 1):
        of_length = lengths - shorter
        size, longer = of_length // (edits + 1), of_length % (edits + 1)
        for i in range(edits + 1):
            start = i * size + np.maximum(0, i - (edits + 1 - longer))
            length = size + (i >= edits + 1 - longer)
            # An edit before the segment moves it, but the edits after it must make up for the rest.
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                at = np.clip(start + move, 0, lengths - length)
                label = (of_length * (edits + 1) + i).astype(np.uint64)
                keys.append(text_codes.mix(spans.of(begins + at, begins + at + length) + label * text_codes.BASE))
    return np.array(keys)


def _meetings(lines: DataFrame) -> DataFrame:
    """Rows of entry and digest for every line that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in text_codes.groups(batch.column(1)):
                keys = _entries(some)
                digests = np.tile(batch.column(0).to_numpy()[first : first + len(some)], len(keys))
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(digests)], names=["entry", "digest"])

    return lines.where(F.length("line") >= LEAST_CHARS).select("digest", "line").mapInArrow(run, "entry bigint, digest bigint")


def _pair_counts(lines: Sequence[str]) -> np.ndarray:
    """For each line, how often pairs of neighbouring characters fall into each bin."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(lines)), np.fromiter(map(len, lines), np.int64, len(lines)))
    within = owner[1:] == owner[:-1]
    bins = (text_codes.mix(codes[:-1] * text_codes.BASE + codes[1:]) % np.uint64(PAIR_BINS)).astype(np.int64)
    places = (owner[:-1] * PAIR_BINS + bins)[within]
    return np.bincount(places, minlength=len(lines) * PAIR_BINS).reshape(-1, PAIR_BINS).astype(np.int32)


def _links(members: list[tuple[int, int, str]], across: bool) -> Iterator[tuple[int, int]]:
    """Links between lines (digest, block, line) of one entry that join all near lines; those already joined are not compared again.

    An edit takes away two pairs of neighbouring characters at most and adds
    two at most, so lines whose counts differ by more are not near.
    """
    members.sort(key=lambda x: len(x[2]))
    digests, blocks, lines = zip(*members, strict=True)
    counts = _pair_counts(lines) if len(lines) > FEW else None
    root = list(range(len(lines)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(1, len(lines)):
        alike = range(i) if counts is None else np.flatnonzero(np.abs(counts[:i] - counts[i]).sum(1) <= 4 * EDITS).tolist()
        for j in reversed(alike):
            if len(lines[i]) - len(lines[j]) > EDITS:
                break
            if (across and blocks[i] == blocks[j]) or (a := top(i)) == (b := top(j)):
                continue
            if within_edits(lines[i], lines[j]):
                root[a] = b
                yield digests[i], digests[j]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within every run of rows with equal entry, low and high; one run is held at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    groups = groupby(rows, key=lambda row: row[:3])
    links = (link for (_, low, high), members in groups for link in _links([row[3:] for row in members], low != high))
    while some := list(islice(links, 10_000)):
        yield pa.record_batch([pa.array(side, pa.int64()) for side in zip(*some, strict=True)], names=["a", "b"])


def near_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Group near lines: node and component (both digests) of every line that has a near one.

    `lines` has digest and line.
    """
    tag = F.col("digest").bitwiseAND(2**31 - 1).cast("int")
    shared = _meetings(lines).groupBy("entry").agg(F.min(tag).alias("low"), F.max(tag).alias("high")).where("low <> high").select("entry")
    shared = stored(shared, f"{folder}/shared")
    met = stored(_meetings(lines).join(if_small(shared), "entry").distinct(), f"{folder}/met")
    wanted = if_small(stored(met.select("digest").distinct(), f"{folder}/wanted"))
    texts = lines.select("digest", "line").join(wanted, "digest").dropDuplicates(["digest"])
    # Near lines mostly meet under several entries; of those with the same lines one is enough.
    same = [F.count("*").alias("members"), F.bit_xor("digest").alias("lines"), F.bit_xor(F.xxhash64("digest")).alias("hashes")]
    sizes = met.groupBy("entry").agg(*same).groupBy("members", "lines", "hashes").agg(F.min("entry").alias("entry"))
    sizes = sizes.select("entry", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    members = met.join(sizes, "entry").join(texts, "digest").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("entry", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "digest", "block", "line")
    group = ["entry", "low", "high"]
    links = dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(_compare, "a bigint, b bigint")
    return connected(links, f"{folder}/groups")


def find_repeated_lines(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with repeated lines: key, `spare` and n_repeated.

    `spare` has the place, digest and length of each repeated line but the
    first of its kind, by key and place. n_repeated counts the characters of
    all, first ones included. Blank lines never count. Rows without a key are passed over, rows with
    equal keys count as one document. Intermediate results go below `folder`.
    """
    split = F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("place", "line")
    lines = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), split).where("trim(line) <> ''")
    lines = lines.withColumn("digest", F.xxhash64(F.col("line").cast("binary")))
    groups = near_lines(lines, folder)
    here = F.struct("key", "place")
    seen = lines.groupBy("digest").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    seen = seen.join(groups.withColumnRenamed("node", "digest"), "digest", "left")
    seen = seen.where("component is not null or first <> last").select("digest", F.coalesce("component", "digest").alias("component"), "first")
    seen = stored(seen, f"{folder}/seen")
    firsts = seen.groupBy("component").agg(F.min("first").alias("holder"))
    holders = stored(seen.select("digest", "component").join(firsts, "component").select("digest", "holder"), f"{folder}/holders")
    repeated = lines.join(if_small(holders), "digest").select("key", F.struct("place", "digest", F.length("line").alias("length")).alias("at"), (here != F.col("holder")).alias("is_spare"))
    found = repeated.groupBy(F.col("key").alias(key)).agg(F.collect_set(F.when(F.col("is_spare"), F.col("at"))).alias("spare"), F.collect_set(F.when(~F.col("is_spare"), F.col("at"))).alias("firsts"))
    length = F.aggregate(F.concat("spare", "firsts"), F.lit(0).cast("bigint"), lambda n, x: n + x["length"])
    return found.select(key, "spare", length.alias("n_repeated"))


def _near_copies(docs: DataFrame, repeated: DataFrame, folder: str, key: str, text: str) -> DataFrame:
    """The keys (`_copy`) of documents that are near copies of others which repeat lines as well."""
    shares = if_small(repeated.select(F.col(key).alias("_copy"), "n_repeated"))
    some = docs.select(F.col(key).alias("_key"), F.col(f"`{text}`").alias("text")).join(shares, F.col("_key") == F.col("_copy"))
    # Rows that repeat a document are no copies of another one.
    some = some.where(F.col("n_repeated") >= ORIGINAL * F.length("text")).select("_copy", "text").dropDuplicates()
    some = stored(some.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/alike")
    linked = join_near_copies(some, folder, "_row").where("n_links > 0").select("_row")
    return some.join(linked, "_row").select("_copy").distinct()


def drop_repeated_lines(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated lines out of the texts. Every row stays, with its other columns, and `n_spare` lines less.

    A document that consists of repeated lines for the most part and is a near
    copy of another one is a copy as a whole. It keeps its text, since dropping
    copies of documents is a matter of its own, and n_spare is 0. Null and
    empty texts stay as they are.
    """
    repeated = stored(find_repeated_lines(docs, f"{folder}/lines", key, text), f"{folder}/repeated")
    copies = _near_copies(docs, repeated, f"{folder}/copies", key, text)
    spare = repeated.where(F.size("spare") > 0).select(F.col(key).alias("_key"), "spare")
    spare = stored(spare.join(copies, F.col("_key") == F.col("_copy"), "left").select("_key", F.col("spare").alias("_spare"), F.col("_copy").isNotNull().alias("_copy")), f"{folder}/spare")

    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spares, near_copies in batches:
            rows = []
            for value, parts, near_copy in zip(texts, spares, near_copies, strict=True):
                value, dropped = value.as_py(), 0
                if value and parts.is_valid:
                    found = {(x["place"], x["digest"]): x["length"] for x in parts.as_py()}
                    if not near_copy.as_py() or sum(found.values()) < WHOLE_COPY * len(value):
                        lines = value.split("\n")
                        digests = {i: np.uint64(xxhash.xxh64_intdigest(lines[i].encode("utf-8", "surrogatepass"), 42)).astype(np.int64) for i, _ in found if i < len(lines)}
                        left = [x for i, x in enumerate(lines) if (i, digests.get(i)) not in found]
                        value, dropped = "\n".join(left), len(lines) - len(left)
                rows.append({"text": value, "n": dropped})
            yield pa.array(rows, pa.struct({"text": pa.string(), "n": pa.int64()}))

    joined = docs.drop("n_spare").join(if_small(spare), docs[key] == spare["_key"], "left")
    # Only texts with lines to cut leave Spark.
    some, whole = F.col("_spare").isNotNull(), F.col(f"`{text}`")
    result = joined.withColumn("_cut", F.arrow_udf(cut, "struct<text: string, n: bigint>")(F.when(some, whole), F.col("_spare"), F.col("_copy")))
    return result.withColumns({text: F.when(some, F.col("_cut.text")).otherwise(whole), "n_spare": F.col("_cut.n")}).drop("_cut", "_key", "_copy", "_spare")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their repeated lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, new_run_dir(spark, "lines"))
