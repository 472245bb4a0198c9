"""Plays in their order: drives, and what a team had called before each play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.operators.cleaning import clean


def with_drives(plays: DataFrame) -> DataFrame:
    """Number each game's drives (`_drive`); plays without an offence team belong to none.

    A drive starts with a game, a kickoff, another team or another half;
    every period of overtime is a half of its own.
    """
    plays = plays.where(F.col("posteam").isNotNull())
    in_game = Window.partitionBy("game_id").orderBy("play_id")
    half = F.when(F.col("qtr").between(1, 4), F.ceil(F.col("qtr") / 2)).otherwise(F.col("qtr"))
    side = F.struct("posteam", half)
    starts = F.col("play_type").eqNullSafe("kickoff") | ~side.eqNullSafe(F.lag(side).over(in_game))
    return plays.withColumn("_starts", starts.cast("int")).withColumn("_drive", F.sum("_starts").over(in_game)).drop("_starts")


def drive_summaries(plays: DataFrame) -> DataFrame:
    """Where each drive began, what was called and how it ended, from its modelled plays; drives without any are left out."""
    ends = [F.min_by("yardline_100", "play_id").alias("start_yardline"), F.max_by("play_type", "play_id").alias("last_type")]
    counts = [F.count("*").alias("plays"), *(F.count_if(F.col("play_type") == kind).alias(name) for kind, name in (("pass", "passes"), ("run", "runs")))]
    yards = F.sum(F.coalesce("yards_gained", F.lit(0.0))).alias("yards")
    drives = clean(with_drives(plays)).groupBy("game_id", "_drive", "posteam").agg(*ends, *counts, yards)
    number = F.row_number().over(Window.partitionBy("game_id").orderBy("_drive")).alias("drive")
    return drives.select("game_id", number, "posteam", "start_yardline", "plays", "passes", "runs", "yards", "last_type")


def calling_history(plays: DataFrame) -> DataFrame:
    """What the offence team had called before each play, in the same game and on earlier dates.

    Earlier dates are summed over one row per team and date, so no task sees
    all plays of a team.
    """
    plays = plays.where(F.col("posteam").isNotNull())
    is_pass = (F.col("play_type") == "pass").cast("bigint")
    before = Window.partitionBy("game_id", "posteam").orderBy("play_id").rowsBetween(Window.unboundedPreceding, -1)
    in_game = Window.partitionBy("game_id", "posteam").orderBy("play_id")
    days = plays.groupBy("posteam", "game_date").agg(F.count("*").alias("n"), F.sum(is_pass).alias("passes"))
    earlier = Window.partitionBy("posteam").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select("posteam", "game_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("past_plays"), F.sum("passes").over(earlier).alias("past_passes"))
    share = lambda passes, n: F.try_divide(passes.cast("double"), n)
    found = plays.join(past, ["posteam", "game_date"]).withColumns({"game_plays": F.count("*").over(before), "_passes": F.sum(is_pass).over(before)})
    return found.select(
        "game_id",
        "play_id",
        "posteam",
        F.lag("play_type").over(in_game).alias("previous_type"),
        "game_plays",
        share(F.col("_passes"), F.col("game_plays")).alias("game_pass_share"),
        "past_plays",
        share(F.col("past_passes"), F.col("past_plays")).alias("past_pass_share"),
    )
