"""Read-only jobs over the stored star tables: what the browser lists and shows.

Every job reads the star tables refreshed from the data folder; games and
plays are resolved to names with joins against the (small) team and season
tables, which adaptive execution broadcasts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.functions import text
from downfield.plans.star import STAR_SQL, StarStore, stored_star
from downfield.sources import tables
from downfield.workspace import new_run_dir


def _named_games(store: StarStore) -> DataFrame:
    seasons = store.read("season").select(F.col("id").alias("season_id"), F.col("year").alias("season"))
    teams = store.read("team")
    home = teams.select(
        F.col("id").alias("home_team_id"), F.col("team_abbr").alias("home_team"), F.col("team_name").alias("home_name")
    )
    away = teams.select(
        F.col("id").alias("away_team_id"), F.col("team_abbr").alias("away_team"), F.col("team_name").alias("away_name")
    )
    return store.read("game").join(seasons, "season_id").join(home, "home_team_id").join(away, "away_team_id")


def seasons_newest_first(store: StarStore) -> DataFrame:
    # One row per season: a small table ranked in one task.
    w = Window.orderBy(F.col("year").desc())
    return store.read("season").withColumn("rank", F.row_number().over(w).cast("int"))


def season_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons_newest_first(stored_star(spark, data_dir)).select("year", "rank")


def season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _named_games(stored_star(spark, data_dir))
    return g.select(
        "season",
        "week",
        "home_team",
        "away_team",
        F.struct(F.col("home_team").alias("team_abbr"), F.col("home_name").alias("team_name")).alias("home"),
        F.struct(F.col("away_team").alias("team_abbr"), F.col("away_name").alias("team_name")).alias("away"),
    )


def games_of_season(store: StarStore, season_id: int) -> DataFrame:
    """Games of one season id; an unknown id gives no rows."""
    return _named_games(store).filter(F.col("season_id") == season_id)


def game_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _named_games(stored_star(spark, data_dir))
    sides = F.posexplode(
        F.array(
            F.struct(F.col("home_team").alias("team_abbr"), F.col("home_name").alias("team_name")),
            F.struct(F.col("away_team").alias("team_abbr"), F.col("away_name").alias("team_name")),
        )
    ).alias("side", "team")
    return g.select("season", "week", "home_team", "away_team", sides).select(
        "season",
        "week",
        "home_team",
        "away_team",
        F.col("side").cast("int").alias("side"),
        "team.team_abbr",
        "team.team_name",
    )


def plays_of(store: StarStore, pairs: DataFrame | None = None) -> DataFrame:
    """Stored plays with their game's key and offence code, optionally for (game id, team id) pairs."""
    plays = store.read("play")
    if pairs is not None:
        plays = plays.join(pairs.select("game_id", "posteam_id"), ["game_id", "posteam_id"], "left_semi")
    g = _named_games(store).select(F.col("id").alias("game_id"), "season", "week", "home_team", "away_team")
    t = store.read("team").select(F.col("id").alias("posteam_id"), F.col("team_abbr").alias("posteam"))
    return plays.drop("season").join(g, "game_id").join(t, "posteam_id")


def game_team_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_of(stored_star(spark, data_dir)).select(
        "season",
        "week",
        "home_team",
        "away_team",
        "posteam",
        "feed_play_id",
        "quarter",
        "time",
        "down",
        "ydstogo",
        "yardline_100",
        "play_type",
    )


def labelled_games(store: StarStore) -> DataFrame:
    g = _named_games(store)
    return g.select(
        "id",
        "season_id",
        "season",
        "week",
        "home_team",
        "away_team",
        "home_team_id",
        "away_team_id",
        text.game_label(F.col("week"), F.col("home_name"), F.col("away_name")).alias("label"),
        text.game_heading(F.col("week"), F.col("home_name"), F.col("away_name")).alias("heading"),
        text.game_display(F.col("week"), F.col("season"), F.col("home_name"), F.col("away_name")).alias("display"),
    )


def game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_games(stored_star(spark, data_dir)).select(
        "season", "week", "home_team", "away_team", "label", "heading", "display"
    )


PIECE = 3
# Searches that match a whole season are dealt over this many groups.
SEARCH_GROUPS = 16
# What a search tells about a game it found.
FOUND = ("season", "week", "home_team", "away_team")


def _pieces(text: Column, size: Column | int) -> Column:
    """All different stretches of `size` characters; none of a shorter text."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))))


def games_with_text(games: DataFrame, searches: DataFrame) -> DataFrame:
    """Pairs of search and game of one season whose lower-cased label holds the search's `needle`.

    An index of all labels' pieces of up to PIECE characters brings them
    together: each search looks up the one of its own pieces that fewest
    labels hold, and the whole text is compared there. The index carries what a
    search tells about a game, since there may be far more pairs than games.
    """
    low = F.lower("label")
    every = F.explode(F.concat(*(F.coalesce(_pieces(low, n), F.array()) for n in range(1, PIECE + 1)))).alias("piece")
    index = games.select(*FOUND, low.alias("low"), every)
    counts = index.groupBy("piece").count()
    needles = searches.select("needle").distinct()
    rarest = needles.select("needle", F.explode(_pieces(F.col("needle"), F.least(F.lit(PIECE), F.length("needle")))).alias("piece")).join(counts, "piece")
    rarest = rarest.groupBy("needle").agg(F.min_by("piece", F.struct("count", "piece")).alias("piece"))
    found = searches.join(rarest, "needle").join(index, ["season", "piece"])
    return found.where(F.contains("low", "needle")).select("search_id", *FOUND)


def search_games(games: DataFrame, searches: DataFrame, years: list[int]) -> DataFrame:
    """Pair each search with the games of its season (all `years` if none) whose label holds its text.

    Matching ignores case (Unicode lower case) and treats `%` and `_` as
    plain characters; empty or missing text matches every candidate. A
    search without a season is expanded to each stored season, so both
    cases are equi-joins on the season. The pairs are not shuffled again.
    """
    all_years = F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<int>")
    s = searches.select(
        "search_id",
        F.explode(F.when(F.col("season").isNull(), all_years).otherwise(F.array(F.col("season")))).alias("season"),
        F.lower("query_text").alias("needle"),
    )
    has_text = F.col("needle").isNotNull() & (F.col("needle") != "")
    by_text = s.filter(has_text).transform(lambda some: games_with_text(games, some))
    whole = s.filter(~has_text | F.col("needle").isNull()).withColumn("_group", F.pmod(F.hash("search_id"), F.lit(SEARCH_GROUPS)))
    dealt = games.select(*FOUND, F.explode(F.sequence(F.lit(0), F.lit(SEARCH_GROUPS - 1))).alias("_group"))
    return by_text.unionByName(whole.join(dealt, ["season", "_group"]).select("search_id", *FOUND))


def game_search(spark: SparkSession, data_dir: str) -> DataFrame:
    store = stored_star(spark, data_dir)
    games = labelled_games(store)
    # One value per stored season reaches the driver.
    years = [r[0] for r in store.read("season").select("year").collect()]
    return search_games(games, tables.game_searches(spark, data_dir), years)


def play_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    p = stored_star(spark, data_dir).read("play")
    return p.select(
        "feed_game_id",
        "feed_play_id",
        text.play_label(F.col("quarter"), F.col("time"), F.col("down"), F.col("ydstogo"), F.col("yardline_100")).alias(
            "label"
        ),
    )


def play_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    store = stored_star(spark, data_dir)
    t = store.read("team").select(F.col("id").alias("posteam_id"), F.col("team_abbr").alias("_abbr"))
    return store.read("play").join(t, "posteam_id").select(
        "feed_game_id",
        "feed_play_id",
        text.play_display(F.col("_abbr"), F.col("game_id"), F.col("quarter"), F.col("down")).alias("display"),
    )


def team_abbr_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse lookup: the listed abbreviation whose name equals each stored team name."""
    teams = stored_star(spark, data_dir).read("team").select("team_name")
    listed = (
        tables.franchises(spark, data_dir)
        .groupBy("team_name")
        .agg(F.min("team_abbr").alias("abbr"))
    )
    return teams.join(listed, "team_name", "left").select("team_name", "abbr")


def selection_context(store: StarStore, selections: DataFrame) -> DataFrame:
    """Resolve chosen (season_id, game_id, team_id) to year, game heading and team name.

    The heading is blank (null) unless the game belongs to the chosen season,
    the team's name unless it plays in the chosen game, whatever the season.
    A field whose id is unknown is blank as well.
    """
    seasons = store.read("season").select(F.col("id").alias("season_id"), "year")
    games = labelled_games(store).select(
        F.col("id").alias("game_id"),
        F.col("season_id").alias("_game_season"),
        "heading",
        "home_team_id",
        "away_team_id",
    )
    teams = store.read("team").select(F.col("id").alias("team_id"), F.col("team_name").alias("_team_name"))
    joined = (
        selections.join(seasons, "season_id", "left")
        .join(games, "game_id", "left")
        .join(teams, "team_id", "left")
    )
    game_ok = F.col("_game_season").eqNullSafe(F.col("season_id"))
    team_ok = ((F.col("team_id") == F.col("home_team_id")) | (F.col("team_id") == F.col("away_team_id")))
    return joined.select(
        *selections.columns,
        "year",
        F.when(game_ok, F.col("heading")).alias("heading"),
        F.when(team_ok, F.col("_team_name")).alias("team_name"),
    )


# --- JSON records ----------------------------------------------------------------

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def write_json_lines(df: DataFrame, json_col: str, path: str) -> None:
    """Write one JSON record per line."""
    df.select(json_col).write.text(path)


def _export(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    write_json_lines(df, "json", os.path.join(new_run_dir(spark, job), "records"))
    return df


def game_records(store: StarStore) -> DataFrame:
    g = _named_games(store)

    def team(side: str):
        return F.struct(
            F.col(f"{side}_team_id").alias("id"),
            F.col(f"{side}_team").alias("team_abbr"),
            F.col(f"{side}_name").alias("team_name"),
        )

    record = F.struct(
        "id",
        F.col("season_id").alias("season"),
        "week",
        team("home").alias("home_team"),
        team("away").alias("away_team"),
    )
    return g.select("season", "week", "home_team", "away_team", F.to_json(record, _JSON_OPTIONS).alias("json"))


def export_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(spark, "game-records", game_records(stored_star(spark, data_dir)))


def export_play_records(spark: SparkSession, data_dir: str) -> DataFrame:
    p = stored_star(spark, data_dir).read("play")
    record = F.struct(*[F.col(c) for c in p.columns])
    return _export(
        spark,
        "play-records",
        p.select("feed_game_id", "feed_play_id", F.to_json(record, _JSON_OPTIONS).alias("json")),
    )


def export_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    s = seasons_newest_first(stored_star(spark, data_dir))
    return _export(
        spark, "season-records", s.select("year", "rank", F.to_json(F.struct("id", "year"), _JSON_OPTIONS).alias("json"))
    )


def export_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stored_star(spark, data_dir).read("team")
    return _export(
        spark,
        "team-records",
        t.select("team_abbr", F.to_json(F.struct("id", "team_abbr", "team_name"), _JSON_OPTIONS).alias("json")),
    )


# --- reference SQL -------------------------------------------------------------

SEASON_LIST_SQL = (
    "WITH" + STAR_SQL + "\nSELECT year, CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS rank FROM season_t"
)

SEASON_GAMES_SQL = "WITH" + STAR_SQL + """
SELECT season, week, home_team, away_team,
       {'team_abbr': home_team, 'team_name': home_name} AS home,
       {'team_abbr': away_team, 'team_name': away_name} AS away
FROM game_named"""

GAME_TEAMS_SQL = "WITH" + STAR_SQL + """
SELECT season, week, home_team, away_team, 0 AS side, home_team AS team_abbr, home_name AS team_name FROM game_named
UNION ALL
SELECT season, week, home_team, away_team, 1, away_team, away_name FROM game_named"""

GAME_TEAM_PLAYS_SQL = "WITH" + STAR_SQL + """
SELECT g.season, g.week, g.home_team, g.away_team, t.team_abbr AS posteam, p.feed_play_id, p.quarter, p.time,
       p.down, p.ydstogo, p.yardline_100, p.play_type
FROM play_t p JOIN game_named g ON p.game_id = g.id JOIN team_t t ON p.posteam_id = t.id"""

_LABELS_SQL = STAR_SQL + """,
labelled AS (
  SELECT *, format('Week {:d}: {} vs {}', week, home_name, away_name) AS label,
         format('{} vs {} (Week {:d})', home_name, away_name, week) AS heading,
         format('{} vs {} (Week {:d}, {:d})', home_name, away_name, week, season) AS display
  FROM game_named
)"""

GAME_LABELS_SQL = "WITH" + _LABELS_SQL + "\nSELECT season, week, home_team, away_team, label, heading, display FROM labelled"

GAME_SEARCH_SQL = "WITH" + _LABELS_SQL + """
SELECT s.search_id, g.season, g.week, g.home_team, g.away_team
FROM game_searches s JOIN labelled g ON (s.season IS NULL OR s.season = g.season)
WHERE s.query_text IS NULL OR s.query_text = '' OR contains(lower(g.label), lower(s.query_text))"""

PLAY_LABELS_SQL = "WITH" + STAR_SQL + """
SELECT feed_game_id, feed_play_id,
       'Q' || COALESCE(CAST(quarter AS VARCHAR), '') || ' / ' || COALESCE(time, '') || ' - '
       || COALESCE(CAST(down AS VARCHAR), '') || '&'
       || COALESCE(regexp_replace(CAST(ydstogo AS VARCHAR), '\\.0$', ''), '') || ' @ '
       || COALESCE(regexp_replace(CAST(yardline_100 AS VARCHAR), '\\.0$', ''), '') || ' yd line' AS label
FROM play_t"""

PLAY_DISPLAY_NAMES_SQL = "WITH" + STAR_SQL + """
SELECT p.feed_game_id, p.feed_play_id,
       t.team_abbr || ' Play in Game ' || CAST(p.game_id AS VARCHAR) || ' (Q' || COALESCE(CAST(p.quarter AS VARCHAR), 'None')
       || ', Down ' || COALESCE(CAST(p.down AS VARCHAR), 'None') || ')' AS display
FROM play_t p JOIN team_t t ON p.posteam_id = t.id"""

TEAM_ABBR_LOOKUP_SQL = "WITH" + STAR_SQL + """
SELECT t.team_name, f.abbr
FROM team_t t LEFT JOIN (SELECT team_name, MIN(team_abbr) AS abbr FROM franchises GROUP BY team_name) f
  ON f.team_name = t.team_name"""
