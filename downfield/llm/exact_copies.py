"""Exact copies of documents, whatever white space they hold.

Every task first merges its own copies, so however often a text occurs, a task
passes it on once. These rows are merged again in groups of tasks (salts), and
the winners of all salts once more for the whole corpus. Digests only bring
texts together: each of the three steps compares the texts themselves.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.llm.components import stored
from downfield.sources.tables import read_table
from downfield.workspace import new_run_dir

SALTS = 16
# Characters that make no difference between two texts.
BLANKS = " \t\n\x0b\x0c\r"


def _without_blanks(text: Column) -> Column:
    return reduce(lambda rest, blank: F.replace(rest, F.lit(blank)), BLANKS, F.coalesce(text, F.lit("")))


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "_normal").agg(F.max("_best").alias("_best"), F.sum("_size").alias("_size"))


def _marked(docs: DataFrame, folder: str, key: str, text: str, digest) -> DataFrame:
    """Documents with the text and digest compared, their own rank, and the best rank and size of their group."""
    normal = _without_blanks(F.col(f"`{text}`"))
    # The longest original text wins, then the smallest key; a missing key loses.
    rank = F.struct(F.char_length(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("chars"), F.bitwise_not(F.col(f"`{key}`").cast("bigint")).alias("key"))
    docs = docs.withColumns({"_normal": normal, "_rank": rank})
    # Never null, so that joins add no filter that computes the digest once more.
    docs = docs.withColumn("_digest", F.coalesce(digest(F.col("_normal")), F.lit("")))

    rows = docs.select("_digest", "_normal", F.col("_rank").alias("_best"), F.lit(1).cast("bigint").alias("_size"), F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("_salt"))
    winners = _merged(rows, "_digest", "_salt")
    groups = _merged(winners.repartition("_digest"), "_digest")
    # Should different texts ever share a digest, their groups keep the text to be told apart by.
    rivals = F.count("*").over(Window.partitionBy("_digest"))
    groups = stored(groups.select("_digest", "_best", "_size", F.when(rivals > 1, F.col("_normal")).alias("_text")), folder)
    if groups.where("_text is not null").isEmpty():
        return docs.join(groups.drop("_text"), "_digest")
    return docs.join(groups, (docs["_digest"] == groups["_digest"]) & F.coalesce(groups["_text"] == docs["_normal"], F.lit(True))).drop(groups["_digest"])


def mark_exact_copies(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", into: str = "copies", digest=lambda x: F.sha2(x, 256)) -> DataFrame:
    """Add to each row a struct of keep_id, size, kept and digest.

    Texts are equal if they are identical without their blanks; null counts as
    empty. Of equal texts the longest original stays, then the one with the
    smallest key (an integer). keep_id is its key, size the number of rows with
    that text, digest that of the text without blanks. A null key stays only if
    there is no other. Rows that also repeat the winner's key and length are
    all marked as kept. An empty table stays empty, other columns stay as they
    are. The groups are stored in `folder`.
    """
    marked = _marked(docs, folder, key, text, digest)
    found = F.struct(F.bitwise_not("_best.key").alias("keep_id"), F.col("_size").alias("size"), (F.col("_rank") == F.col("_best")).alias("kept"), F.col("_digest").alias("digest"))
    return marked.withColumn(into, found).drop("_normal", "_rank", "_digest", "_best", "_size", "_text")


def drop_exact_copies(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each text, chosen as in mark_exact_copies; of rows that also repeat its key and length, any one."""
    marked = _marked(docs, folder, key, text, lambda x: F.sha2(x, 256))
    return marked.where("_rank = _best").dropDuplicates(["_digest", "_normal"]).select(*(f"`{c}`" for c in docs.columns))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    docs = mark_exact_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"), new_run_dir(spark, "exact-copies"))
    found = F.col("copies")
    return docs.select("doc_id", found["keep_id"].alias("keep_id"), found["size"].alias("group_size"), found["kept"].alias("kept"), found["digest"].alias("text_sha256"))


DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       text_sha256
FROM texts
WINDOW best AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
