"""Keep the current-plays table up to date from the play feed as a stream.

Each micro-batch is merged into the table (latest `ingested_at` per play).
The merge is idempotent, so a batch replayed after a restart, between its
table commit and its checkpoint commit, leaves the table unchanged; the
checkpoint keeps the stream from losing or re-reading any other file.
Late records, even days after their game, simply replace older versions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from downfield.schema import PLAY_FEED_SCHEMA
from downfield.sources import tables
from downfield.sources.current_table import CurrentPlaysTable
from downfield.workspace import shared_dir


# Each batch costs one merge or scoring round, however many files it has.
FILES_PER_BATCH = 200


def start_feed_upsert(spark: SparkSession, feed_path: str, table: CurrentPlaysTable, checkpoint: str, available_now=True):
    """Start the stream over the files or folders of files named like `feed_path`.

    With `available_now` it processes what has landed and stops.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = (
        tables.stream_table(spark, feed_path, PLAY_FEED_SCHEMA, FILES_PER_BATCH)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_play_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the current-plays table of this version of the feed up to date; a stopped run is continued."""
    run = shared_dir(spark, "feed-stream", tables.input_version(spark, data_dir, "play_feed"))
    table = CurrentPlaysTable(spark, os.path.join(run, "current_plays"))
    start_feed_upsert(spark, tables.table_path(data_dir, "play_feed"), table, os.path.join(run, "checkpoint")).awaitTermination()
    return table.read()
