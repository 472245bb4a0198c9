"""Load the play feed day by day into a stored table, with a log of what each day changed.

The current plays and the log live in one folder that outlives each run and
are switched together. A run loads all days after the last logged one, whether
that is yesterday or ten seasons: what every day changed follows from the days
on which each play was sent, so many days cost one merge. Stopped runs leave
nothing behind; the next one loads the same days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.config import PLAY_KEY
from downfield.schema import DAILY_LOAD_SCHEMA, PLAY_FEED_SCHEMA
from downfield.sources.current_table import merged_seasons
from downfield.sources.stored_tables import StoredTables


def utc_date(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def day_changes(records: DataFrame, known: DataFrame, plays_before: int) -> DataFrame:
    """One log row per load date of `records`, loaded in order onto a table that holds the keys `known`."""
    key = list(PLAY_KEY)
    sent = records.groupBy(*key, utc_date("ingested_at").alias("load_date")).agg(F.count("*").alias("n"), F.count_distinct("ingested_at").alias("versions"))
    first = F.min("load_date").over(Window.partitionBy(*key))
    sent = sent.withColumn("is_first", F.col("load_date") == first).join(known.select(*key, F.lit(True).alias("is_known")), key, "left")
    is_new = F.col("is_first") & F.col("is_known").isNull()
    days = sent.groupBy("load_date").agg(F.sum("n").alias("records"), F.sum(F.col("n") - F.col("versions")).alias("copies"), F.count_if(is_new).alias("inserted"), F.count_if(~is_new).alias("updated"))
    # One row per date from here on.
    return days.withColumn("plays", plays_before + F.sum("inserted").over(Window.orderBy("load_date")))


class DailyLoads:
    def __init__(self, spark: SparkSession, root: str):
        self.tables = StoredTables(spark, root, {"plays": PLAY_FEED_SCHEMA, "log": DAILY_LOAD_SCHEMA})

    def plays(self) -> DataFrame:
        return self.tables.read("plays")

    def log(self) -> DataFrame:
        return self.tables.read("log")

    def load(self, feed: DataFrame, until: str | None = None) -> None:
        """Load the days after the last logged one, up to and including `until` if given.

        Records of days already loaded are taken as loaded, so repeating a load changes nothing.
        """
        state = self.tables.state()
        done = self.tables.read("log", state).agg(F.max("load_date").alias("last"), F.max_by("plays", "load_date").alias("plays")).first()
        day = utc_date("ingested_at")
        new = feed.where(day > F.lit(done["last"])) if done["last"] else feed
        new = new.where(day <= F.lit(until).cast("date")) if until else new
        if new.isEmpty():
            return
        changes = day_changes(new, self.tables.read("plays", state), done["plays"] or 0)
        log = state.folders.get("log", {}).get("", []) + self.tables.write("log", changes.coalesce(1))[""]
        self.tables.switch(state, {"plays": merged_seasons(self.tables, state, new), "log": {"": log}})
