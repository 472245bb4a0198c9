"""Turn raw documents into a token corpus: one stage after another over everything that the last one kept.

Each stage takes (spark, docs, data_dir) and returns a DataFrame with the
columns of `documents`; the last one returns the tokens. Between stages the
documents are stored as Parquet, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import bpe, contamination, language, near_copies, repeated_lines
from downfield.llm.components import stored
from downfield.sources.tables import read_table
from downfield.workspace import new_run_dir

ROWS_PER_BATCH = 1000


def small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let rows travel between Spark and Python in batches of ROWS_PER_BATCH, which bounds both sides' memory for long texts.

    This changes the session's setting and leaves it so, since a stage runs only when its result is written.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
        return stage(spark, docs, data_dir)

    return run_stage


@small_batches
def in_some_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language: null and empty texts, and those without a letter.

    Unlabelled documents get the language found as their label.
    """
    model = spark.sparkContext.broadcast(language.fit(docs))
    found = language.identify(docs, model, into="_language").where(F.col("_language.lang") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_language.lang")).select(docs.columns)


@small_batches
def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that other documents have already; every document stays, null and empty texts as they are."""
    found = repeated_lines.drop_repeated_lines(docs, new_run_dir(spark, "lines"))
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


@small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words are copies only if they are equal."""
    return near_copies.drop_near_copies(docs, new_run_dir(spark, "near-copies")).select(docs.columns)


@small_batches
def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; null and empty texts contain none and stay."""
    found = contamination.find_items(docs, read_table(spark, data_dir, "benchmark"), into="_leaks")
    return found.where(F.size("_leaks") == 0).select(docs.columns)


@small_batches
def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text, and decode it again as a trainer will see it; null and empty texts have no tokens."""
    encoded = bpe.encode(docs, bpe.read_vocabulary(spark), into="_tokens", back=True)
    return encoded.select("doc_id", "lang", "source", "_tokens.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_some_language),
    ("lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
