"""What was known about a play at a given moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.config import COMBINED_FIRST_SEASON, COMBINED_LAST_SEASON, PLAY_KEY
from downfield.operators import cleaning

ARRIVAL = "ingested_at"


def play_versions(feed: DataFrame) -> DataFrame:
    """Every version of each play with the period in which it was the latest.

    A record that says the same as the one before it continues that version;
    any other starts a new one, also one that returns to earlier values.
    """
    values = [c for c in feed.columns if c not in (*PLAY_KEY, ARRIVAL)]
    in_order = Window.partitionBy(*PLAY_KEY).orderBy(ARRIVAL)
    row = F.struct(*values)
    starts = feed.withColumn("_is_new", F.row_number().over(in_order) == 1).withColumn("_is_new", F.col("_is_new") | ~row.eqNullSafe(F.lag(row).over(in_order)))
    starts = starts.where("_is_new").drop("_is_new").withColumnRenamed(ARRIVAL, "valid_from")
    in_order = Window.partitionBy(*PLAY_KEY).orderBy("valid_from")
    return starts.select(*PLAY_KEY, F.row_number().over(in_order).alias("version"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), *values)


def answer() -> Column:
    """The play type that a record stands for: that of a modelled play by a known team, else null."""
    season = F.col("season").between(COMBINED_FIRST_SEASON, COMBINED_LAST_SEASON)
    return F.when(cleaning.is_modelled_type() & cleaning.not_two_point() & season & F.col("posteam").isNotNull(), F.col("play_type"))


def answers_then_and_now(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Per request, the answer that its play's records gave at that moment and the one they give now.

    An as-of join: each request meets the few distinct records of its play,
    and the latest one up to the request is picked while they are grouped.
    """
    records = feed.select(*PLAY_KEY, ARRIVAL, answer().alias("answer")).distinct()
    met = requests.select("request_id", *PLAY_KEY, "requested_at").join(records, list(PLAY_KEY), "left")
    known = F.col(ARRIVAL) <= F.col("requested_at")
    latest = lambda rows: F.max(F.when(rows, F.struct(ARRIVAL, "answer")))["answer"]
    found = met.groupBy("request_id").agg(
        latest(known).alias("actual_then"),
        latest(F.col(ARRIVAL).isNotNull()).alias("actual_now"),
        F.count_distinct(F.when(~known, F.col(ARRIVAL))).alias("newer_versions"),
    )
    return found.select("request_id", "actual_then", "actual_now", (~F.col("actual_then").eqNullSafe(F.col("actual_now"))).alias("changed"), "newer_versions")
