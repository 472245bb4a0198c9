"""The season, team, game and play tables and the ways to load them.

A load writes all its tables first and then switches to them at once, so a
reader never sees a play without its game, nor half a load.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.config import PLAY_KEY
from downfield.operators import star
from downfield.schema import LANDED_SCHEMA, REJECTED_LINE_SCHEMA, STAR_SCHEMAS, STAR_TABLES
from downfield.sources.stored_tables import State, StoredTables

LOAD_MODES = ("refresh", "append", "clear")
# Without these a landed play has no place in the star tables.
NEEDED = ("game_id", "play_id", "week", "home_team", "away_team", "posteam")


class UnknownLoadMode(ValueError):
    pass


class StarStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = StoredTables(spark, root, STAR_SCHEMAS | {"incomplete_play": LANDED_SCHEMA, "rejected_line": REJECTED_LINE_SCHEMA})

    def is_loaded(self) -> bool:
        return self.tables.state().number > 0

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name)

    def counts(self) -> DataFrame:
        """Rows per table, in load order."""
        state = self.tables.state()
        rows = [(name, self.tables.read(name, state).count()) for name in STAR_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")

    def load(self, plays: DataFrame, franchises: DataFrame, mode: str = "append") -> None:
        """Load combined plays.

        `refresh` empties and reloads, `append` adds unseen dimension rows and
        one play row per loaded play, `clear` empties and stops. Any other
        mode is rejected before a table changes.
        """
        if mode not in LOAD_MODES:
            raise UnknownLoadMode(f"unknown load mode {mode!r}; expected one of {', '.join(LOAD_MODES)}")
        before = self.tables.state()
        now = before if mode == "append" else State(before.number)
        folders = now.folders if mode == "clear" else self._added(now, self._stage(plays), franchises)
        self.tables.switch(before, folders)

    def _added(self, now: State, plays: DataFrame, franchises: DataFrame) -> dict[str, dict[str, list[str]]]:
        """Write what `plays` adds to each table, dimensions first; return all tables' folders."""
        for name in STAR_TABLES:
            seasons, teams, games, stored = (self.tables.read(n, now) for n in STAR_TABLES)
            match name:
                case "season":
                    rows = star.season_rows(plays, seasons)
                case "team":
                    rows = star.team_rows(plays, teams, franchises)
                case "game":
                    rows = star.game_rows(plays, games, seasons, teams)
                case "play":
                    rows = star.play_rows(plays, seasons, teams, games, stored)
            paths = now.folders.get(name, {}).get("", []) + self.tables.write(name, rows)[""]
            now = State(now.number, now.folders | {name: {"": paths}})
        return now.folders

    def _stage(self, plays: DataFrame) -> DataFrame:
        """Write the input once, so the four table builds read it, not its lineage.

        The dimensions then scan only the columns they need.
        """
        path = os.path.join(self.root, "staged", uuid.uuid4().hex)
        plays.write.parquet(path)
        return self.spark.read.schema(plays.schema).parquet(path)

    def delete_seasons(self, years: list[int]) -> None:
        """Delete seasons and, cascading, their games and those games' plays. Teams stay."""
        before = self.tables.state()
        seasons, games, plays = (self.tables.read(name, before) for name in ("season", "game", "play"))
        kept = seasons.filter(~F.col("year").isin(years))
        games = games.join(kept.select(F.col("id").alias("season_id")), "season_id", "left_semi")
        plays = plays.join(games.select(F.col("id").alias("game_id")), "game_id", "left_semi")
        self.tables.switch(before, before.folders | {name: self.tables.write(name, rows) for name, rows in (("season", kept), ("game", games), ("play", plays))})

    def backfill(self, landed: DataFrame, rejected_lines: DataFrame, franchises: DataFrame) -> DataFrame:
        """Add the landed plays that are not stored yet; return a report per season.

        A play is known by its feed keys. Stored plays never change; of several
        landed rows of one play the first by file and line is taken. Rows that
        lack one of NEEDED and lines that could not be parsed are kept in the
        quarantine tables `incomplete_play` and `rejected_line`, replacing
        those of the last backfill. Everything becomes visible at once.
        """
        before = self.tables.state()
        landed = self._stage(landed)
        complete = F.forall(F.array(*(F.col(c).isNotNull() for c in NEEDED)), lambda x: x)
        stored = self.tables.read("play", before).select(F.col("feed_game_id").alias("game_id"), F.col("feed_play_id").alias("play_id"))
        columns = [c for c in landed.columns if c not in PLAY_KEY]
        first = F.min_by(F.struct(*columns), F.struct("source_file", "line_no")).alias("first")
        new = landed.where(complete).join(stored, list(PLAY_KEY), "left_anti").groupBy(*PLAY_KEY).agg(first).select(*PLAY_KEY, "first.*")
        new = self._stage(new)
        folders = self._added(before, new, franchises)
        folders |= {"incomplete_play": self.tables.write("incomplete_play", landed.where(~complete)), "rejected_line": self.tables.write("rejected_line", rejected_lines)}
        after = self.tables.switch(before, folders)

        count = lambda rows, name: rows.groupBy("season").agg(F.count("*").alias(name))
        report = landed.groupBy("season").agg(F.count("*").alias("candidates"), F.count_if(~complete).alias("incomplete"))
        report = report.join(count(new, "added"), "season", "left").join(count(self.tables.read("play", after), "plays"), "season", "left").fillna(0)
        return report.select("season", "candidates", "incomplete", (F.col("candidates") - F.col("incomplete") - F.col("added")).alias("repeated"), "added", "plays")
