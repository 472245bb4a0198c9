"""Connected groups in a graph too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows of a few numbers each (about 16 MB) is sent to all executors.
SMALL_ROWS = 500_000


def if_small(table: DataFrame) -> DataFrame:
    """Mark a stored, narrow table for broadcasting if its counted rows allow it; larger ones are shuffled."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that what follows neither repeats its work nor depends on an executor."""
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


LINKED = "a bigint, b bigint, links bigint"


def linked_members(nodes: np.ndarray, links: np.ndarray, copies: np.ndarray) -> pa.Table:
    """What a matrix of links says about its nodes, without listing the links.

    For each node with links: the node (a), the smallest node that it hangs
    together with here (b) and the copies that its links lead to (links).
    """
    order = np.argsort(nodes)
    nodes, links, copies = nodes[order], links[np.ix_(order, order)], copies[order]
    root = np.arange(len(nodes))
    while True:
        lower = np.minimum(root, np.where(links, root[None, :], len(root)).min(1, initial=len(root)))
        if (lower == root).all():
            break
        root = lower
    linked = (links @ copies.astype(np.float64)).astype(np.int64)
    some = linked > 0
    return pa.table({"a": nodes[some], "b": nodes[root[some]], "links": linked[some]})


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest member of each node's group: rows of node and component.

    `links` has columns a and b (bigint) and need not be symmetric; nodes are
    those that occur in it. In every round a node takes the smallest label
    around it, then the label that this one has got itself, so the rounds
    grow with the logarithm of a group's width. Tables of each round go below
    `folder`.
    """
    pairs = links.where("a <> b").select("a", "b")
    both = stored(pairs.union(pairs.select("b", "a")).distinct(), f"{folder}/links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), f"{folder}/labels-0")
    for step in range(1, 1000):
        around = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels.node == around.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        lower = stored(lower, f"{folder}/lower-{step}")
        of_label = lower.select(F.col("node").alias("label"), F.col("component").alias("jump"))
        jumped = lower.join(of_label, lower.component == of_label.label, "left")
        labels = stored(jumped.select("node", F.least("component", "jump").alias("component"), (F.least("component", "jump") < F.col("old")).alias("changed")), f"{folder}/labels-{step}")
        if labels.where("changed").isEmpty():
            return labels.select("node", "component")
    raise RuntimeError("the groups did not settle")
