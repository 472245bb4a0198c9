"""Build the season, team, game and play tables from combined plays.

Dimensions are get-or-create: keys already stored keep their ids, unseen
keys get new ids after the current maximum. Ids are deterministic:

* seasons and teams are numbered in key order over their (small) sets of
  new keys;
* games are numbered inside their season, after an offset made from the
  new-game counts of earlier seasons, so no task numbers all games;
* plays are numbered inside their game, ordered by feed key, continuing
  from the game's last stored ordinal, and id = game id * PLAY_ID_STRIDE +
  ordinal.
Numbering inside a season or game uses `ranking.ordered_rank`, so neither a
big season nor a big game is sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.flags import situation_flag_columns
from downfield.operators.ranking import ordered_rank
from downfield.schema import GAME_SCHEMA, PLAY_COLUMNS, SEASON_SCHEMA, TEAM_SCHEMA
from downfield.workspace import with_known_size

PLAY_ID_STRIDE = 10_000_000
GAME_KEY = ("season", "week", "home_team", "away_team")


def _max_id(existing: DataFrame) -> int:
    # A single aggregate value reaches the driver; an empty local relation needs no job.
    if existing.isEmpty():
        return 0
    return existing.agg(F.max("id")).first()[0] or 0


def _number(new: DataFrame, order_cols, base: int) -> DataFrame:
    # `new` holds one row per new key of a small dimension (years, team codes).
    w = Window.orderBy(*order_cols)
    return new.withColumn("id", (F.lit(base) + F.row_number().over(w)).cast("bigint"))


def season_rows(plays: DataFrame, existing: DataFrame) -> DataFrame:
    """Season rows to insert for years not yet stored."""
    years = plays.select(F.col("season").alias("year")).filter(F.col("year").isNotNull()).distinct()
    new = years.join(existing.select("year"), "year", "left_anti")
    return _number(new, ["year"], _max_id(existing)).select(*SEASON_SCHEMA.fieldNames())


def team_codes(plays: DataFrame, cols=("home_team", "away_team", "posteam")) -> DataFrame:
    return (
        plays.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("team_abbr"))
        .filter(F.col("team_abbr").isNotNull())
        .distinct()
    )


def team_name(code: Column, names: Column) -> Column:
    """The listed name of a code, else the code itself."""
    return F.coalesce(names, code)


def team_rows(plays: DataFrame, existing: DataFrame, franchises: DataFrame) -> DataFrame:
    """Team rows for codes not yet stored, named from the franchise list."""
    new = team_codes(plays).join(existing.select("team_abbr"), "team_abbr", "left_anti")
    named = new.join(franchises.select("team_abbr", F.col("team_name").alias("_listed")), "team_abbr", "left")
    named = named.withColumn("team_name", team_name(F.col("team_abbr"), F.col("_listed")))
    return _number(named, ["team_abbr"], _max_id(existing)).select(*TEAM_SCHEMA.fieldNames())


def game_keys(plays: DataFrame, seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct game keys of `plays`, resolved to season and team ids."""
    keys = plays.select(*GAME_KEY).distinct()
    return (
        keys.join(seasons.select(F.col("id").alias("season_id"), F.col("year").alias("season")), "season")
        .join(teams.select(F.col("id").alias("home_team_id"), F.col("team_abbr").alias("home_team")), "home_team")
        .join(teams.select(F.col("id").alias("away_team_id"), F.col("team_abbr").alias("away_team")), "away_team")
    )


def game_rows(plays: DataFrame, existing: DataFrame, seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Game rows for (season, week, home, away) keys not yet stored."""
    id_key = ["season_id", "week", "home_team_id", "away_team_id"]
    new = game_keys(plays, seasons, teams).join(existing.select(*id_key), id_key, "left_anti")
    counts = new.groupBy("season").agg(F.count(F.lit(1)).alias("_n"))
    # One row per season with new games.
    before = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    base = _max_id(existing)
    # Numbered in (week, home, away) order inside the season, in week slices, so a
    # season holding most games is not numbered in one task.
    ranked = ordered_rank(new.join(offsets, "season"), ["season"], ["week", "home_team", "away_team"], "week")
    return ranked.withColumn("id", (F.lit(base) + F.col("_offset") + F.col("_rank")).cast("bigint")).select(
        *GAME_SCHEMA.fieldNames()
    )


def resolve_keys(plays: DataFrame, seasons: DataFrame, teams: DataFrame, games: DataFrame) -> DataFrame:
    """Attach the stored game id and offence team id to each play."""
    resolved = game_keys_of_plays(plays, seasons, teams)
    return resolved.join(
        games.select(F.col("id").alias("game_id"), "season_id", "week", "home_team_id", "away_team_id"),
        ["season_id", "week", "home_team_id", "away_team_id"],
    ).join(teams.select(F.col("id").alias("posteam_id"), F.col("team_abbr").alias("posteam")), "posteam")


def game_keys_of_plays(plays: DataFrame, seasons: DataFrame, teams: DataFrame) -> DataFrame:
    p = plays.withColumnRenamed("game_id", "feed_game_id").withColumnRenamed("play_id", "feed_play_id")
    return (
        p.join(seasons.select(F.col("id").alias("season_id"), F.col("year").alias("season")), "season")
        .join(teams.select(F.col("id").alias("home_team_id"), F.col("team_abbr").alias("home_team")), "home_team")
        .join(teams.select(F.col("id").alias("away_team_id"), F.col("team_abbr").alias("away_team")), "away_team")
    )


def _is_one(c: str) -> Column:
    return F.col(c).eqNullSafe(1)


def play_rows(plays: DataFrame, seasons: DataFrame, teams: DataFrame, games: DataFrame, existing: DataFrame) -> DataFrame:
    """Stored play rows for plays with an offence team, numbered after existing ones."""
    resolved = resolve_keys(plays.filter(F.col("posteam").isNotNull()), seasons, teams, games)
    flags = situation_flag_columns()
    last = with_known_size(existing.groupBy("game_id").agg(F.max(F.col("id") % PLAY_ID_STRIDE).alias("_last")), "last-plays")
    # Numbered in feed-key order inside the game; one game holding a third of all
    # plays is cut into play-id slices and spread over many tasks.
    ranked = ordered_rank(resolved.join(last, "game_id", "left"), ["game_id"], ["feed_game_id", "feed_play_id"], "feed_play_id")
    ordinal = F.coalesce(F.col("_last"), F.lit(0)) + F.col("_rank")
    full = F.raise_error(F.lit(f"a game holds no more than {PLAY_ID_STRIDE - 1} plays")).cast("bigint")
    numbered = ranked.withColumn("id", (F.col("game_id") * PLAY_ID_STRIDE + F.when(ordinal < PLAY_ID_STRIDE, ordinal).otherwise(full)).cast("bigint"))
    cols = {
        "id": F.col("id"),
        "game_id": F.col("game_id"),
        "posteam_id": F.col("posteam_id"),
        "posteam_type": F.coalesce("posteam_type", F.lit("unknown")),
        "defteam": F.coalesce("defteam", F.lit("unknown")),
        "quarter": F.col("qtr"),
        "quarter_seconds_remaining": F.coalesce("quarter_seconds_remaining", F.lit(0.0)),
        "qtr_seconds_remaining": F.lit(None).cast("int"),
        "shotgun": _is_one("shotgun"),
        "no_huddle": _is_one("no_huddle"),
        "goal_to_go": _is_one("goal_to_go"),
        "time": F.coalesce("time", F.lit("unknown")),
        "quarter_half": flags["quarter_half"],
    }
    for name in ("is_losing", "short_yardage", "late_game", "medium_yardage", "long_yardage", "clock_pressure", "red_zone"):
        cols[name] = flags[name] == 1
    return numbered.select(*[(cols[c] if c in cols else F.col(c)).alias(c) for c in PLAY_COLUMNS])


def plays_without_team(plays: DataFrame) -> DataFrame:
    """Combined plays that cannot be stored because no team had the ball."""
    return plays.filter(F.col("posteam").isNull())
