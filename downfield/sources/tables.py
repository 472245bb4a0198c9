"""Readers for the input tables of one data folder.

A data folder holds one Parquet dataset per table, named `<table>.parquet`.
Only the columns a query selects are read: Spark prunes the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """Read a table as a stream, whether `path` names one file, a folder of files, or several of either by a pattern."""
    # Spark takes a plain path for a folder; the braces make it a pattern, which may also name a file.
    folder, name = os.path.split(path)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(os.path.join(folder, f"{{{name}}}"))


def input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Identify the present content of input tables by their files' paths, sizes and times.

    Spark lists the files, so this works on any store it reads from, and a
    change to one file inside a table's folder shows. No content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    found = files.load([table_path(data_dir, n) for n in names]).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    row = found.agg(F.count("*").alias("n"), F.bit_xor("file").alias("a"), F.bit_xor(F.xxhash64("file")).alias("b")).first()
    return f"{row['n']}-{(row['a'] or 0) % 2**64:016x}{(row['b'] or 0) % 2**64:016x}"


def play_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_feed")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "franchises")


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests")


def game_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_searches")
