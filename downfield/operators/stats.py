"""Per-team and per-type statistics over play tables.

All of these are hash aggregates with map-side partial aggregation, so a
team holding a large share of all plays costs one small partial row per
input partition, not one hot task. Null group keys form no group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.config import MODELLED_PLAY_TYPES
from downfield.workspace import with_known_size


def _ranked(df: DataFrame, count_col: str, tie_col: str) -> DataFrame:
    # The ranked input is one row per distinct value: a small aggregate.
    w = Window.orderBy(F.col(count_col).desc(), F.col(tie_col).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def frequencies(df: DataFrame, col: str, count_name: str = "plays") -> DataFrame:
    """Rows per non-null value of `col`, ranked most frequent first, ties by value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return _ranked(counts, count_name, col)


def shares(df: DataFrame, col: str = "play_type", by: str = "posteam") -> DataFrame:
    """Per `by`, rows per `col` value and their share of the group's rows."""
    counts = df.filter(F.col(by).isNotNull()).groupBy(by, col).agg(F.count(F.lit(1)).alias("plays"))
    totals = counts.groupBy(by).agg(F.sum("plays").alias("_total"))
    return counts.join(totals, by).select(by, col, "plays", (F.col("plays") / F.col("_total")).alias("share"))


def mean_epa(df: DataFrame, by: str = "posteam") -> DataFrame:
    """Mean of non-null `epa` per team and how many plays carry one."""
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.avg("epa").alias("mean_epa"), F.count("epa").alias("plays_with_epa"))
    )


def type_crosstab(df: DataFrame, types=MODELLED_PLAY_TYPES, by: str = "posteam") -> DataFrame:
    """Team by play-type counts, one column per type, empty cells 0.

    Conditional counts instead of a pivot: the type list is fixed, so no
    extra pass over the data is needed to find the pivot values.
    """
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(*[F.count_if(F.col("play_type") == t).alias(t) for t in types])
    )


def run_pass_rates(df: DataFrame, by: str = "posteam") -> DataFrame:
    """Passes plus runs per team and each one's share; kicks are not counted."""
    agg = (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count_if(F.col("play_type") == "pass").alias("passes"),
            F.count_if(F.col("play_type") == "run").alias("runs"),
        )
        .withColumn("total", F.col("passes") + F.col("runs"))
    )
    return agg.select(
        by,
        "passes",
        "runs",
        "total",
        F.try_divide(F.col("passes").cast("double"), F.col("total")).alias("pass_rate"),
        F.try_divide(F.col("runs").cast("double"), F.col("total")).alias("run_rate"),
    )


def label_domain(df: DataFrame, label: str = "play_type", by: str = "posteam") -> DataFrame:
    """Sorted distinct labels per team. The set per team is bounded by the label count."""
    return (
        df.filter(F.col(by).isNotNull() & F.col(label).isNotNull())
        .groupBy(by)
        .agg(F.sort_array(F.collect_set(label)).alias("labels"))
    )


def training_groups(df: DataFrame, by: str = "posteam") -> DataFrame:
    """Distinct non-null teams with their row counts."""
    return df.filter(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def tendency_rates(df: DataFrame, by: str = "posteam") -> DataFrame:
    """Per team: plays, share of short-yardage plays and share of passes."""
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.avg(F.when(F.col("ydstogo") <= 3, 1).otherwise(0)).alias("team_short_pass_rate"),
            F.avg(F.when(F.col("play_type") == "pass", 1).otherwise(0)).alias("team_pass_rate"),
        )
    )


def tendency_trend(df: DataFrame, by: str = "posteam", period: str = "season") -> DataFrame:
    """Per team and season: plays, short-yardage share, pass share, and the pass share's change.

    `pass_rate_change` is the difference from the team's previous season
    present in the data (null for its first). The lag runs over the
    aggregated table, one row per team and season, never over plays.
    """
    per_season = (
        df.filter(F.col(by).isNotNull())
        .groupBy(by, period)
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.avg(F.when(F.col("ydstogo") <= 3, 1).otherwise(0)).alias("short_yardage_rate"),
            F.avg(F.when(F.col("play_type") == "pass", 1).otherwise(0)).alias("pass_rate"),
        )
    )
    prev = Window.partitionBy(by).orderBy(F.col(period).asc_nulls_first())
    return per_season.withColumn("pass_rate_change", F.col("pass_rate") - F.lag("pass_rate").over(prev))


def with_tendency_rates(df: DataFrame, by: str = "posteam") -> DataFrame:
    """Attach each team's rates to its plays; plays without a team get nulls.

    The rates are a partial-then-final aggregate joined back on the team: a
    whole-partition window would move every play of a team to one task.
    The rate table has one row per team and is written first, so that plays are
    not shuffled by team to meet it.
    """
    rates = with_known_size(tendency_rates(df, by).drop("plays"), "tendency-rates")
    return df.join(rates, by, "left")


def team_codes(feed: DataFrame, cols=("home_team", "away_team", "posteam", "defteam")) -> DataFrame:
    """Distinct non-null team codes appearing in any of `cols`."""
    return (
        feed.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("team_abbr"))
        .filter(F.col("team_abbr").isNotNull())
        .distinct()
    )


def team_name_lookup(feed: DataFrame, franchises: DataFrame) -> DataFrame:
    """Name every team code seen in the feed; a code not in the list names itself."""
    codes = team_codes(feed)
    names = franchises.select("team_abbr", F.col("team_name").alias("_name"))
    return codes.join(names, "team_abbr", "left").select(
        "team_abbr",
        F.coalesce("_name", "team_abbr").alias("team_name"),
        F.col("_name").isNotNull().alias("in_list"),
    )


def unknown_team_codes(feed: DataFrame, franchises: DataFrame) -> DataFrame:
    """Codes the franchise list lacks, with the rows and seasons they appear in.

    Each feed row contributes each distinct code once, so a row naming the
    code as both home team and offence counts once.
    """
    cols = ("home_team", "away_team", "posteam", "defteam")
    per_row = feed.select(
        "season", F.explode(F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in cols])))).alias("team_abbr")
    )
    unknown = per_row.join(franchises.select("team_abbr"), "team_abbr", "left_anti")
    return unknown.groupBy("team_abbr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
