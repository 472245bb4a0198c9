"""The current version of each play, and what the feed's resends reveal.

The feed resends records identically and restates some later with corrected
values. A play's current version is its record with the greatest
`ingested_at`; records equal in key and arrival time are identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.config import PLAY_KEY


def latest_per_key(df: DataFrame, key=PLAY_KEY, order_col: str = "ingested_at") -> DataFrame:
    """One row per `key`: the row with the greatest `order_col`.

    Planned as a hash shuffle on the key and a per-key top-1; Spark inserts a
    partial group limit before the shuffle, so resends are dropped map-side.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def latest_where(df: DataFrame, kept: Column, key=PLAY_KEY, order_col: str = "ingested_at") -> DataFrame:
    """The rows of `latest_per_key` that meet `kept`.

    A record that doesn't meet it may still replace one that does, so it takes
    part, but only with its key and time: its other values are left out before
    the shuffle.
    """
    slim = {c: F.when(kept, F.col(c)) for c in df.columns if c not in (*key, order_col)}
    return latest_per_key(df.withColumns({**slim, "_kept": kept}), key, order_col).where("_kept").drop("_kept")


def merge_latest(current: DataFrame, batch: DataFrame, key=PLAY_KEY, order_col: str = "ingested_at") -> DataFrame:
    """Upsert `batch` into `current`, keeping the latest record per key.

    Idempotent: merging any subset of records already merged, in any order
    or batching, gives the same table.
    """
    return latest_per_key(current.unionByName(batch.select(*current.columns)), key, order_col)


def current_plays(feed: DataFrame) -> DataFrame:
    """The play feed reduced to the current version of every play."""
    return latest_per_key(feed)


def restated_plays(feed: DataFrame, key=PLAY_KEY, order_col: str = "ingested_at") -> DataFrame:
    """Keys sent in two or more distinct versions, with the columns the latest changed.

    Versions are distinct rows; since records equal in key and arrival time
    are copies, they are counted by distinct arrival time. `changed` lists,
    sorted, the columns other than `order_col` whose earliest and latest
    values differ, null equal to null.
    """
    value_cols = [c for c in feed.columns if c not in (*key, order_col)]
    row = F.struct(*[F.col(c) for c in value_cols])
    agg = (
        feed.groupBy(*key)
        .agg(
            F.count_distinct(order_col).alias("versions"),
            F.min(order_col).alias("first_at"),
            F.max(order_col).alias("last_at"),
            F.min_by(row, F.col(order_col)).alias("_first"),
            F.max_by(row, F.col(order_col)).alias("_last"),
        )
        .filter(F.col("versions") >= 2)
    )
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c))
                for c in sorted(value_cols)
            ]
        )
    )
    return agg.select(
        *key,
        F.col("versions").cast("bigint").alias("versions"),
        "first_at",
        "last_at",
        changed.alias("changed"),
    )


def late_records(current: DataFrame, grace_days: int = 1) -> DataFrame:
    """Current plays whose record arrived (as a UTC date) after game day plus `grace_days`."""
    arrival_day = F.expr("date_from_unix_date(CAST(floor(unix_micros(ingested_at) / 86400000000D) AS INT))")
    return (
        current.select("game_id", "play_id", "game_date", arrival_day.alias("_arrived"))
        .withColumn("days_late", F.datediff("_arrived", "game_date").cast("int"))
        .filter(F.col("days_late") > grace_days)
        .select("game_id", "play_id", "game_date", "days_late")
    )


def request_latency(requests: DataFrame, current: DataFrame, key=PLAY_KEY) -> DataFrame:
    """Per request: when its play's latest record arrived and how long before the request.

    `latency_seconds` is requested_at minus the latest record's arrival;
    it is negative, and `updated_after_request` true, when the play was
    restated after the request, so the answer given then used an older
    version. Requests naming no known play keep nulls.
    """
    latest = current.select(*key, F.col("ingested_at").alias("latest_ingested_at"))
    micros = F.unix_micros(F.col("requested_at")) - F.unix_micros(F.col("latest_ingested_at"))
    return (
        requests.select("request_id", *key, "requested_at")
        .join(latest, list(key), "left")
        .select(
            "request_id",
            *key,
            "requested_at",
            "latest_ingested_at",
            (micros.cast("double") / F.lit(1_000_000.0)).alias("latency_seconds"),
            (F.col("latest_ingested_at") > F.col("requested_at")).alias("updated_after_request"),
        )
    )
