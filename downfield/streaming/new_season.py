"""Predict the plays of a new season as the feed delivers them.

Every team's forest is trained on the earlier seasons and saved. Each
micro-batch of the feed is scored with the saved models and written to a
folder named by the batch, so a batch replayed after a restart replaces its
own answers. A play that is restated later is predicted again; its latest
record counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.config import COMBINED_LAST_SEASON, MODELLED_PLAY_TYPES, PLAY_KEY
from downfield.functions.flags import with_situation_flags
from downfield.operators import cleaning, metrics
from downfield.operators.current import latest_per_key
from downfield.operators.search import SEASON_SETTINGS, SearchSpace
from downfield.plans.scoring import predict, scoring_rows
from downfield.plans.training import ModelRegistry, team_models
from downfield.schema import PLAY_FEED_SCHEMA
from downfield.sources import tables
from downfield.workspace import shared_dir

FILES_PER_BATCH = 200
PREDICTION_SCHEMA = "game_id string, play_id bigint, ingested_at timestamp, posteam string, actual string, is_play boolean, predicted string, probabilities map<string, double>"


def predict_records(registry: ModelRegistry, records: DataFrame, after: int = COMBINED_LAST_SEASON) -> DataFrame:
    """The latest record of each play with its prediction.

    Records that are no modelled play of a later season by a known team get
    is_play false and no prediction. They are kept, since they may replace one
    that was. The outcome of a play is no input of its prediction.
    """
    is_play = (F.col("season") > after) & F.col("posteam").isNotNull() & cleaning.is_modelled_type() & cleaning.not_two_point()
    records = latest_per_key(records).withColumns({"is_play": F.coalesce(is_play, F.lit(False)), "actual": F.col("play_type")})
    keep = [*PLAY_KEY, "ingested_at", "posteam", "actual", "is_play"]
    rows = scoring_rows(with_situation_flags(records.where("is_play")), registry.read("manifest"), lambda name: F.col(name).cast("double"))
    scored = predict(registry, rows, keep).select(*PLAY_KEY, "predicted", "probabilities")
    return records.select(*keep).join(scored, list(PLAY_KEY), "left")


def start_season_predictions(spark: SparkSession, feed_path: str, registry: ModelRegistry, out: str, checkpoint: str, available_now: bool = True):
    """Start the stream over the files or folders of files named like `feed_path`; with `available_now` it stops after what has landed."""

    def score(batch: DataFrame, batch_id: int) -> None:
        predict_records(registry, batch).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    source = tables.stream_table(spark, feed_path, PLAY_FEED_SCHEMA, FILES_PER_BATCH)
    writer = source.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def season_predictions(spark: SparkSession, out: str) -> DataFrame:
    """What the stream has answered so far: one row per play, with the probability of each type."""
    latest = latest_per_key(spark.read.schema(PREDICTION_SCHEMA).parquet(os.path.join(out, "batch=*"))).where("is_play")
    chance = lambda kind: F.when(F.col("predicted").isNotNull(), F.coalesce(F.col("probabilities")[kind], F.lit(0.0))).alias(f"p_{kind}")
    return latest.select(*PLAY_KEY, "posteam", "actual", "predicted", *map(chance, MODELLED_PLAY_TYPES))


def new_season_predictions(spark: SparkSession, data_dir: str, settings: SearchSpace = SEASON_SETTINGS) -> DataFrame:
    """Train on 2020 to 2024, predict what the feed brings of later seasons, and store how right that was per team."""
    registry = team_models(spark, data_dir, settings)
    run = shared_dir(spark, "new-season", os.path.basename(registry.root), tables.input_version(spark, data_dir, "play_feed"))
    out = os.path.join(run, "predictions")
    start_season_predictions(spark, tables.table_path(data_dir, "play_feed"), registry, out, os.path.join(run, "checkpoint")).awaitTermination()
    found = season_predictions(spark, out)
    scored = found.where("predicted is not null")
    labels = scored.groupBy("posteam").agg(F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias("labels"))
    metrics.accuracy(scored).write.mode("overwrite").parquet(os.path.join(run, "accuracy"))
    metrics.confusion(scored, labels).write.mode("overwrite").parquet(os.path.join(run, "confusion"))
    return found
