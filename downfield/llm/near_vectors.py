"""Groups of near-equal embeddings, found through small-world graphs.

Equal vectors are taken together first. The rest are dealt to shards, each
with a navigable graph of its own, and every vector is looked up in every
shard. A graph is written to a file by the task that builds it and read by
those that search it, so that it never passes through a shuffle. What the graphs find only serves to bring candidates together: within
each group so found, all pairs are verified in double precision, block by
block. In a dense group the nearest vectors are all of the same group and hide
those of others, so groups are searched again without their own members until
none finds another. A sample of vectors is compared with all others as an
audit; as long as links are missing there, the search is repeated with a wider
beam.
"""

from __future__ import annotations

import math
import uuid
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.components import LINKED, connected, linked_members, stored
from downfield.llm.small_world import SmallWorld
from downfield.sources.tables import read_table
from downfield.workspace import file_system, new_run_dir

SIMILAR = 0.95
# Searches work in single precision, so candidates may lie this much below the threshold.
MARGIN = 1e-4
SHARDS, VECTORS_PER_SHARD = 8, 200_000
QUERIES_PER_BLOCK, MEMBERS_PER_BLOCK = 16_384, 1024
BEAM, LINKS_PER_SHARD = 24, 6
# Vectors compared with all others, and the share of its links that must be found for a vector on average.
AUDITED, RECALL = 2000, 0.999

# Vectors compared with the audited ones at once.
TOGETHER = 1024
# Tasks that build or search graphs: enough that few of them get two graphs.
FEWEST_TASKS, MOST_TASKS = 64, 4000

GRAPH = "dims int, shard int, path string"


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _graphs(vectors: DataFrame, folder: str) -> DataFrame:
    """Build a graph for each `dims` and `shard`, one file each below `folder`, and list the files."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        dims, shard = (x.as_py() for x in key)
        unit = _unit(_matrix(table.column("embedding"), dims)).astype(np.float32)
        arrays = [table.column("node").to_numpy(), unit.ravel()]
        for layer in SmallWorld(unit).layers:
            arrays += [layer.members.astype("<i8"), layer.links.astype("<i4").ravel()]
        system, path = file_system(f"{folder}/files")
        system.create_dir(path, recursive=True)
        # A repeated task leaves an unlisted file at most.
        name = f"{dims}-{shard}-{uuid.uuid4().hex[:8]}.arrow"
        with system.open_output_stream(f"{path}/{name}") as file:
            row = pa.table({str(k): pa.array([x.tobytes()], pa.large_binary()) for k, x in enumerate(arrays)})
            with pa.ipc.new_file(file, row.schema) as writer:
                writer.write_table(row)
        return pa.table({"dims": pa.array([dims], pa.int32()), "shard": pa.array([shard], pa.int32()), "path": [f"{folder}/files/{name}"]})

    shards = vectors.select("dims", "shard").distinct().count()
    dealt = vectors.select("node", "dims", "embedding", "shard").repartition(min(MOST_TASKS, max(FEWEST_TASKS, shards)), "dims", "shard")
    return stored(dealt.groupBy("dims", "shard").applyInArrow(build, GRAPH), f"{folder}/list")


def _read_graph(uri: str, dims: int) -> tuple[np.ndarray, SmallWorld]:
    """The nodes of a graph's vectors, and the graph."""
    system, path = file_system(uri)
    with system.open_input_file(path) as file:
        row = pa.ipc.open_file(file).read_all()
    nodes, vectors, *layers = (np.frombuffer(x[0].as_buffer(), kind) for x, kind in zip(row.columns, ["<i8", "<f4", *["<i8", "<i4"] * row.num_columns]))
    layers = [(members, links.reshape(len(members), -1)) for members, links in zip(layers[::2], layers[1::2], strict=True)]
    return nodes, SmallWorld(vectors.reshape(-1, dims), layers)


def _every(n: int) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _shard(node: str, shards: int) -> F.Column:
    return F.pmod(F.xxhash64(node), F.lit(shards)).cast("int")


def _candidates(asking: DataFrame, graphs: DataFrame, blocks: int, beam: int) -> DataFrame:
    """Look vectors up in the graph of the shard beside them: pairs of near vectors, the nearest few of each shard."""

    def search(key: tuple, queries: pa.Table) -> pa.Table:
        path, dims, _ = (x.as_py() for x in key)
        known, world = _read_graph(path, dims)
        asked = queries.column("node").to_numpy()
        ids, near = world.search(_unit(_matrix(queries.column("embedding"), dims)).astype(np.float32), beam)
        found = (near >= SIMILAR - MARGIN) & (ids >= 0) & (known[ids] != asked[:, None])
        found &= np.cumsum(found, axis=1) <= LINKS_PER_SHARD
        return pa.table({"a": np.repeat(asked, found.sum(1)), "b": known[ids[found]]})

    keys = ["path", "dims", "block"]
    asking = asking.select("node", "dims", "embedding", _shard("node", blocks).alias("block"), "shard").join(F.broadcast(graphs), ["dims", "shard"])
    dealt = asking.select("node", "embedding", *keys).repartition(min(MOST_TASKS, max(FEWEST_TASKS, blocks * graphs.count())), *keys)
    return dealt.groupBy(keys).applyInArrow(search, "a bigint, b bigint")


def _across(classes: DataFrame, candidates: DataFrame, blocks: int, shards: int, beam: int, folder: str) -> DataFrame:
    """Join groups whose members hide each other: the candidates' groups, node and component.

    A pair can only be hidden if both vectors found as many near ones in some
    shard as are passed on, so no others are searched again. Groups are
    numbered. For each binary digit, those with a 0 are looked up among those
    with a 1 and the other way round; any two groups differ in some digit.
    """
    full = candidates.groupBy("a", _shard("b", shards)).count().where(F.col("count") >= LINKS_PER_SHARD)
    full = stored(full.select(F.col("a").alias("node")).distinct(), f"{folder}/full")
    groups = connected(candidates, f"{folder}/groups-0")
    for step in range(1, 1000):
        crowded = full.join(groups, "node")
        numbers = stored(crowded.select("component").distinct().withColumn("number", F.monotonically_increasing_id()), f"{folder}/numbers-{step}")
        ones, zeros = numbers.agg(F.bit_or("number"), F.bit_or(F.bitwise_not("number"))).first()
        digits = [i for i in range(63) if (ones or 0) >> i & (zeros or 0) >> i & 1]
        if not digits:
            return groups
        members = classes.join(crowded.join(numbers, "component").select("node", "number"), "node")
        digit = F.posexplode(F.array(*(F.shiftright("number", i).bitwiseAND(1).cast("int") for i in digits))).alias("place", "digit")
        members = members.select("node", "dims", "embedding", digit)
        side = lambda digit: (F.col("place") * 2 + digit) * shards
        own = members.select("node", "dims", "embedding", (side(F.col("digit")) + _shard("node", shards)).alias("shard"))
        asking = members.select("node", "dims", "embedding", side(1 - F.col("digit")).alias("first"), _every(shards).alias("more"))
        asking = asking.withColumn("shard", F.col("first") + F.col("more"))
        graphs = _graphs(own, f"{folder}/graphs-{step}")
        more = stored(_candidates(asking, graphs, blocks, beam), f"{folder}/more-{step}")
        if more.isEmpty():
            return groups
        # A group's members hang together by its smallest one.
        groups = connected(more.union(groups.select("node", "component")), f"{folder}/groups-{step}")
    raise RuntimeError("the groups did not settle")


def _verify(key: tuple, table: pa.Table) -> pa.Table:
    """Links among a group's members, within a block or between two blocks."""
    _, dims, low, high = (x.as_py() for x in key)
    vectors = _unit(_matrix(table.column("embedding"), dims))
    links = vectors @ vectors.T >= SIMILAR
    np.fill_diagonal(links, False)
    if low != high:
        blocks = table.column("block").to_numpy()
        links &= blocks[:, None] != blocks[None, :]
    return linked_members(table.column("node").to_numpy(), links, table.column("copies").to_numpy())


def _verified(classes: DataFrame, groups: DataFrame) -> DataFrame:
    members = classes.join(groups, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / MEMBERS_PER_BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("component", "dims", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "embedding")
    return dealt.groupBy("component", "dims", "low", "high").applyInArrow(_verify, LINKED)


def _true_links(classes: DataFrame) -> dict[int, int]:
    """For a sample of at most AUDITED vectors, the links to all others."""
    sample = classes.orderBy(F.xxhash64("node", F.lit(1))).limit(AUDITED).select("node", "dims", "embedding").toArrow()
    by_dims = {d: sample.filter(pa.compute.equal(sample.column("dims"), d)) for d in sample.column("dims").unique().to_pylist()}
    known = {d: (x.column("node").to_numpy(), _unit(_matrix(x.column("embedding"), d))) for d, x in by_dims.items()}
    known = classes.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(a, TOGETHER) for x in batches for a in range(0, x.num_rows, TOGETHER)):
            dims = batch.column(1).to_numpy()
            for d, (nodes, vectors) in known.value.items():
                some = batch.filter(pa.array(dims == d))
                if some.num_rows:
                    links = _unit(_matrix(some.column(2), d)) @ vectors.T >= SIMILAR
                    links &= some.column(0).to_numpy()[:, None] != nodes[None, :]
                    yield pa.record_batch([pa.array(nodes), pa.array((some.column(3).to_numpy() @ links.astype(np.int64)))], names=["node", "links"])

    counts = classes.select("node", "dims", "embedding", "copies").mapInArrow(count, "node bigint, links bigint")
    return {r["node"]: r["links"] for r in counts.groupBy("node").agg(F.sum("links").alias("links")).collect()}


def group_near_vectors(vectors: DataFrame, folder: str, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each row: key, n_links, component_id and kept (key = component_id).

    Two vectors are linked if the cosine of their angle is SIMILAR or more,
    other rows with an equal vector included. Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths. component_id is the smallest key that
    links lead to. Intermediate results go below `folder`.
    """
    e = F.col(f"`{embedding}`")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("key"), F.when(finite, e).alias("embedding"))
    classes = rows.where("embedding is not null").groupBy("embedding").agg(F.min("key").alias("low"), F.count("*").alias("copies"))
    classes = classes.select(F.monotonically_increasing_id().alias("node"), F.size("embedding").alias("dims"), "embedding", "low", "copies")
    classes = stored(classes, f"{folder}/classes")
    n = classes.count()
    shards, blocks = max(SHARDS, math.ceil(n / VECTORS_PER_SHARD)), max(1, math.ceil(n / QUERIES_PER_BLOCK))

    graphs = _graphs(classes.withColumn("shard", _shard("node", shards)), f"{folder}/graphs")
    wanted, beam = _true_links(classes) if n else {}, BEAM
    while True:
        asking = classes.select("node", "dims", "embedding", _every(shards).alias("shard"))
        candidates = stored(_candidates(asking, graphs, blocks, beam), f"{folder}/candidates-{beam}")
        groups = _across(classes, candidates, blocks, shards, beam, f"{folder}/beam-{beam}")
        found = stored(_verified(classes, groups), f"{folder}/found-{beam}")
        links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
        got = {r["node"]: r["links"] for r in links.where(F.col("node").isin([k for k, v in wanted.items() if v])).collect()}
        shares = [min(1.0, got.get(k, 0) / v) for k, v in wanted.items() if v]
        if sum(shares) >= RECALL * len(shares):
            break
        if beam >= n:
            warnings.warn(f"only {sum(shares) / len(shares):.2%} of a vector's links were found on average", stacklevel=2)
            break
        beam *= 2

    groups = connected(found, f"{folder}/groups")
    of_class = classes.join(links, "node", "left").join(groups, "node", "left")
    of_class = of_class.select("embedding", "low", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    lowest = of_class.groupBy("component").agg(F.min("low").alias("component_id"))
    result = rows.join(of_class.join(lowest, "component").drop("component", "low"), "embedding", "left")
    result = result.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
    return result.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def near_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal vectors that each embedding belongs to."""
    return group_near_vectors(read_table(spark, data_dir, "embeddings"), new_run_dir(spark, "vectors"))
