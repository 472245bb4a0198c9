"""The current-plays table: the latest record of every play, kept by merging.

The table is stored by season, so a batch of new records rewrites only the
seasons it touches. A record that moves a play to another season also
rewrites the season holding the play's older version, found by a key-only scan
of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.config import PLAY_KEY
from downfield.operators.current import merge_latest
from downfield.schema import PLAY_FEED_COLUMNS, PLAY_FEED_SCHEMA
from downfield.sources.stored_tables import State, StoredTables


def merged_seasons(tables: StoredTables, state: State, batch: DataFrame, name: str = "plays") -> dict[str, list[str]]:
    """Write the seasons that `batch` touches anew; return the folders of all seasons."""
    batch = batch.select(*PLAY_FEED_COLUMNS)
    stored = state.folders.get(name, {})
    touched = set()
    if stored:
        moved_from = tables.read(name, state).select(*PLAY_KEY, "season").join(batch.select(*PLAY_KEY).distinct(), list(PLAY_KEY), "left_semi")
        # Bounded: one row per season touched by the batch.
        seasons = batch.select("season").union(moved_from.select("season")).distinct()
        touched = {r["part"] for r in seasons.select(F.col("season").cast("string").alias("part")).collect()}
    merged = merge_latest(tables.read(name, state, sorted(touched & set(stored))), batch)
    return {part: paths for part, paths in stored.items() if part not in touched} | tables.write(name, merged, by="season")


class CurrentPlaysTable:
    def __init__(self, spark: SparkSession, root: str):
        self.tables = StoredTables(spark, root, {"plays": PLAY_FEED_SCHEMA})

    def read(self) -> DataFrame:
        return self.tables.read("plays")

    def merge(self, batch: DataFrame) -> None:
        """Upsert `batch`; merging the same records again changes nothing."""
        state = self.tables.state()
        self.tables.switch(state, state.folders | {"plays": merged_seasons(self.tables, state, batch)})
