"""Answer prediction requests as they arrive, reading the request table as a stream.

Each micro-batch scores only the plays its requests name and writes its
answers to a folder named by the batch id, replacing that folder. A batch
replayed after a restart rewrites the same answers, so every request is
answered exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downfield.plans.scoring import answer_requests, score_plays, stored_plays_with_team
from downfield.plans.star import stored_star
from downfield.plans.training import team_models
from downfield.sources import tables
from downfield.workspace import new_run_dir

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("play_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)
ANSWER_SCHEMA = "request_id bigint, matched boolean, actual string, predicted string"


# Each batch costs one merge or scoring round, however many files it has.
FILES_PER_BATCH = 200


def start_request_scoring(spark, requests_path, plays, registry, out, checkpoint, available_now=True):
    def answer(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.select(
            F.col("game_id").alias("feed_game_id"), F.col("play_id").alias("feed_play_id")
        ).distinct()
        named = plays.join(wanted, ["feed_game_id", "feed_play_id"], "left_semi")
        answers = answer_requests(batch, named, score_plays(spark, registry, named))
        answers.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    writer = (
        tables.stream_table(spark, requests_path, REQUEST_SCHEMA, FILES_PER_BATCH)
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "request-stream")
    out = os.path.join(run, "answers")
    plays = stored_plays_with_team(stored_star(spark, data_dir))
    query = start_request_scoring(
        spark,
        tables.table_path(data_dir, "prediction_requests"),
        plays,
        team_models(spark, data_dir),
        out,
        os.path.join(run, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.schema(ANSWER_SCHEMA).parquet(os.path.join(out, "batch=*"))
