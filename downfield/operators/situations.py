"""How teams play in given situations, and how their situations change."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SITUATION = ("down", "distance", "red_zone")


def distance() -> Column:
    """Yards to go as a word; null if unknown."""
    yards = F.col("ydstogo")
    return F.when(yards <= 3, "short").when(yards <= 7, "medium").when(yards > 7, "long")


def situation_tendencies(plays: DataFrame) -> DataFrame:
    """Per team and situation, how often each play type is called, beside the league's share.

    Grouping sets count teams and the league in one pass over the plays; all
    that follows works on these counts.
    """
    known = plays.dropna(subset=["posteam", "down", "ydstogo", "yardline_100"]).select("posteam", "down", distance().alias("distance"), (F.col("yardline_100") <= 20).alias("red_zone"), "play_type")
    call = [F.col(c) for c in (*SITUATION, "play_type")]
    counts = known.groupingSets([[F.col("posteam"), *call], call], "posteam", *call).agg(F.count("*").alias("plays"), F.grouping("posteam").alias("is_league"))
    here = Window.partitionBy("is_league", "posteam", *SITUATION)
    shares = counts.withColumn("share", F.col("plays") / F.sum("plays").over(here))
    league = shares.where("is_league = 1").select(*SITUATION, "play_type", F.col("share").alias("league_share"))
    rank = F.row_number().over(Window.partitionBy("posteam", *SITUATION).orderBy(F.desc("plays"), "play_type")).alias("rank")
    return shares.where("is_league = 0").join(league, [*SITUATION, "play_type"]).select("posteam", *SITUATION, "play_type", "plays", "share", "league_share", rank)


def falling_rates(trials: DataFrame, at: str, success: Column) -> DataFrame:
    """Per value of `at`: attempts, made, and the probability of success, which never rises with `at`.

    Isotonic regression: neighbours whose shares rise are pooled. Values of
    one pool share its fitted value, and the pool's own counts give the
    probability exactly.
    """
    counts = trials.groupBy(at).agg(F.count("*").alias("attempts"), F.count_if(success).alias("made"))
    if counts.isEmpty():
        return counts.withColumn("probability", F.lit(None).cast("double"))
    rows = counts.withColumn("_share", F.col("made") / F.col("attempts")).withColumn("_weight", F.col("attempts").cast("double"))
    rows = VectorAssembler(inputCols=[at], outputCol="_at").transform(rows)
    model = IsotonicRegression(isotonic=False, featuresCol="_at", labelCol="_share", weightCol="_weight", predictionCol="_fitted").fit(rows)
    # One row per value of `at`, so pools are small.
    pool = Window.partitionBy("_fitted")
    return model.transform(rows).select(at, "attempts", "made", (F.sum("made").over(pool) / F.sum("attempts").over(pool)).alias("probability"))


def distribution_shift(rows: DataFrame, by: str, features: list[str], is_new: Column) -> DataFrame:
    """Per group and feature, the greatest difference between the old and the new distribution (Kolmogorov-Smirnov).

    Values are counted first; running totals go over different values only.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))).alias("cell")
    values = rows.select(by, is_new.alias("_is_new"), cells).groupBy(by, "cell.feature", "cell.value")
    known = F.col("cell.value").isNotNull()
    values = values.agg(F.count_if(known & ~F.col("_is_new")).alias("old"), F.count_if(known & F.col("_is_new")).alias("new"))
    every = Window.partitionBy(by, "feature")
    up_to = every.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: F.try_divide(F.sum(c).over(up_to), F.sum(c).over(every))
    values = values.withColumn("gap", F.abs(share("old") - share("new")))
    return values.groupBy(by, "feature").agg(F.sum("old").alias("old_values"), F.sum("new").alias("new_values"), F.max("gap").alias("distance"))
