"""Jobs that compare what teams do with what could be expected: passes, the value of calls, and seasons ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.config import PLAY_KEY
from downfield.operators import drives, expected, held_out, metrics
from downfield.plans.features import combined_plays
from downfield.workspace import new_run_dir, with_known_size


def passes_and_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_plays(spark, data_dir).where(F.col("play_type").isin("pass", "run"))


def pass_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each team passes, season by season, than the league would in its situations."""
    plays = passes_and_runs(spark, data_dir).where(F.col("posteam").isNotNull())
    return expected.over_expected(expected.pass_chances(plays, new_run_dir(spark, "pass-chances")))


def call_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well yards and expected points can be foretold for a pass and for a run in each situation."""
    return expected.call_values(passes_and_runs(spark, data_dir), new_run_dir(spark, "call-values"))


def seasons_ahead(spark: SparkSession, data_dir: str, forest: dict = expected.FOREST) -> DataFrame:
    """How well forests trained on earlier seasons predict the next one.

    `forest` has MLlib's settings. The default trains in minutes; several
    hundred deep trees take hours.
    """
    return expected.season_backtest(combined_plays(spark, data_dir), new_run_dir(spark, "seasons-ahead"), forest)


def confused_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which situations each team's forest takes runs for passes or passes for runs.

    Every confused play and the counts of all types taken for each other are
    stored beside the predictions.
    """
    folder = new_run_dir(spark, "confused")
    plays = combined_plays(spark, data_dir).where(F.col("posteam").isNotNull())
    predicted = held_out.all_plays_predicted(plays, folder)
    scored = predicted.select(*PLAY_KEY, "posteam", F.col("label").alias("actual"), "predicted")
    metrics.confused_pairs(scored).write.parquet(f"{folder}/confused")
    labels = scored.groupBy("posteam").agg(F.array_sort(F.array_compact(F.array_union(F.collect_set("actual"), F.collect_set("predicted")))).alias("labels"))
    metrics.confusion(scored.where("predicted is not null"), labels).write.parquet(f"{folder}/confusion")
    return held_out.confused_situations(predicted)


def history_forest_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a team's plays are easier to predict for a forest that also knows what the team called before."""
    plays = with_known_size(combined_plays(spark, data_dir).where(F.col("posteam").isNotNull()), "team-plays")
    return held_out.history_gain(plays, drives.calling_history(plays), new_run_dir(spark, "history-gain"))
