"""Write a table once, partitioned by a group column, in files of bounded size.

Jobs that run one step per group (one model per team) read each group back
with partition pruning, so every row is read once in all instead of once per
group. Each group is spread over files of about `rows_per_file` rows: a
group holding a third of all rows becomes many files written by many tasks,
and a small group stays one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.workspace import with_known_size

ROWS_PER_FILE = 2_000_000


def write_by_group(
    df: DataFrame, path: str, group: str, key_cols: list[str], rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write `df` below `path`, partitioned by `group`, `key_cols` spreading a group over its files."""
    # One row per group: its file count. The total sets how many write tasks there are.
    count = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("int").alias("_files")
    files = with_known_size(df.groupBy(group).agg(count), "files-of-groups")
    total = files.agg(F.sum("_files")).first()[0] or 1
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.col("_files"))
    (
        df.join(files, [group], "left")
        .withColumn("_file", F.coalesce(spread, F.lit(0)))
        .repartition(int(total), group, "_file")
        .drop("_files", "_file")
        .write.partitionBy(group)
        .parquet(path)
    )


def read_group(spark: SparkSession, path: str, schema, group: str, value: str) -> DataFrame:
    """The rows of one group; the filter on the partition column prunes every other group's files."""
    return spark.read.schema(schema).parquet(path).filter(F.col(group) == F.lit(value))
