"""Score stored plays with their offence team's forest.

A stored play is turned back into its team's design row: quarter becomes
`qtr`, booleans become 0/1, and each indicator named in the team's manifest
is 1 when the play's stored level equals it. Columns are ordered as at
training; a name the play lacks is 0 and an unseen level gives 0.

The rows to score are written once partitioned by team; each model then
reads only its team's files, and the branches are unioned into one result.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.config import CATEGORICAL_FEATURES, FOREST_NUMERIC_FEATURES
from downfield.plans.star import StarStore, stored_star
from downfield.plans.training import ModelRegistry, impute, team_models
from downfield.sources import tables
from downfield.sources.by_group import read_group, write_by_group
from downfield.workspace import new_run_dir

# Stored play column behind each numeric model input.
_STORED_AS = {"qtr": "quarter"}
_BOOLEAN_INPUTS = {
    "shotgun",
    "no_huddle",
    "goal_to_go",
    "is_losing",
    "short_yardage",
    "late_game",
    "medium_yardage",
    "long_yardage",
    "clock_pressure",
    "red_zone",
}


def _stored_value(name: str):
    col = F.col(_STORED_AS.get(name, name))
    if name in _BOOLEAN_INPUTS:
        return F.when(col, 1.0).when(~col, 0.0)
    return col.cast("double")


def stored_plays_with_team(store: StarStore) -> DataFrame:
    teams = store.read("team").select(F.col("id").alias("posteam_id"), F.col("team_abbr").alias("posteam"))
    return store.read("play").join(teams, "posteam_id")


def scoring_rows(plays: DataFrame, manifest: DataFrame, number: Callable[[str], Column] = _stored_value) -> DataFrame:
    """Each play's design row in its team's training column order; teams without a manifest row drop out.

    `number` gives the column behind a numeric feature's name. A team's columns
    are the numeric features, the same for all teams, and then its indicators,
    so only the indicators are looked up by name.
    """
    numbers = F.array(*(number(name) for name in FOREST_NUMERIC_FEATURES))

    def indicator(name: Column) -> Column:
        own = [name == F.concat(F.lit(f"{c}_"), F.col(c)) for c in CATEGORICAL_FEATURES]
        return F.when(reduce(Column.__or__, own), 1.0).otherwise(0.0)

    joined = plays.join(manifest.select("posteam", "feature_names"), "posteam")
    indicators = F.slice("feature_names", len(FOREST_NUMERIC_FEATURES) + 1, F.size("feature_names"))
    return joined.withColumn("features", F.concat(numbers, F.transform(indicators, indicator))).drop("feature_names")


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = stored_plays_with_team(stored_star(spark, data_dir))
    manifest = team_models(spark, data_dir).read("manifest")
    return scoring_rows(plays, manifest).select("feed_game_id", "feed_play_id", "posteam", "features")


def predict(registry: ModelRegistry, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Predicted class and the `probabilities` of all classes per row, null for a team without a model.

    Missing values are filled with the team's stored training medians. The
    filled rows are written once partitioned by team, and each model reads
    only its team's files, so every row is read once in all.
    """
    spark = registry.spark
    layout = registry.read("layout").select("posteam", "labels", "medians")
    prepared = rows.join(layout, "posteam", "left").withColumn("features", impute()).select(*keep, "labels", "features")
    path = os.path.join(new_run_dir(spark, "scoring-rows"), "rows")
    write_by_group(prepared, path, "posteam", [c for c in keep if c != "posteam"])
    models = registry.load_models()
    branches = []
    for team, model in sorted(models.items()):
        part = read_group(spark, path, prepared.schema, "posteam", team).withColumn(
            "features", array_to_vector("features")
        )
        scored = model.transform(part).select(
            *keep,
            F.element_at(F.col("labels"), F.col("prediction").cast("int") + 1).alias("predicted"),
            F.map_from_arrays("labels", vector_to_array("probability")).alias("probabilities"),
        )
        branches.append(scored)
    stored = spark.read.schema(prepared.schema).parquet(path)
    unmodelled = stored.filter(~F.col("posteam").isin(list(models)) | F.col("posteam").isNull()).select(
        *keep, F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("map<string, double>").alias("probabilities")
    )
    out = unmodelled
    for b in branches:
        out = out.unionByName(b)
    return out


def score_plays(spark: SparkSession, registry: ModelRegistry, plays: DataFrame) -> DataFrame:
    manifest = registry.read("manifest")
    keep = ["feed_game_id", "feed_play_id", "posteam", "actual"]
    with_features = plays.withColumn("actual", F.col("play_type"))
    modelled = scoring_rows(with_features, manifest)
    no_model = with_features.join(manifest.select("posteam"), "posteam", "left_anti").select(
        *keep, F.lit(None).cast("string").alias("predicted")
    )
    return predict(registry, modelled, keep).drop("probabilities").unionByName(no_model)


def score_all_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored play in one job and write the predictions table."""
    registry = team_models(spark, data_dir)
    plays = stored_plays_with_team(stored_star(spark, data_dir))
    out = os.path.join(new_run_dir(spark, "predictions"), "predictions")
    score_plays(spark, registry, plays).write.parquet(out)
    return spark.read.parquet(out)


def answer_requests(requests: DataFrame, plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per request: whether it names a stored play, the play's type and its prediction."""
    keyed = plays.select(
        F.col("feed_game_id").alias("game_id"), F.col("feed_play_id").alias("play_id"), F.lit(True).alias("_hit")
    ).distinct()
    preds = predictions.select(
        F.col("feed_game_id").alias("game_id"), F.col("feed_play_id").alias("play_id"), "actual", "predicted"
    )
    return (
        requests.select("request_id", "game_id", "play_id")
        .join(keyed, ["game_id", "play_id"], "left")
        .join(preds, ["game_id", "play_id"], "left")
        .select(
            "request_id",
            F.coalesce("_hit", F.lit(False)).alias("matched"),
            "actual",
            "predicted",
        )
    )


def requested_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored plays named by a request, and their predictions (only those plays are scored)."""
    registry = team_models(spark, data_dir)
    store = stored_star(spark, data_dir)
    requests = tables.prediction_requests(spark, data_dir)
    plays = stored_plays_with_team(store).join(
        requests.select(F.col("game_id").alias("feed_game_id"), F.col("play_id").alias("feed_play_id")).distinct(),
        ["feed_game_id", "feed_play_id"],
        "left_semi",
    )
    return plays, score_plays(spark, registry, plays)


def score_requested_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, preds = requested_predictions(spark, data_dir)
    return answer_requests(tables.prediction_requests(spark, data_dir), plays, preds)
