"""Jobs that build, reload, extend and prune the star tables.

The star load reads combined plays and the franchise list.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import star
from downfield.plans import seasons
from downfield.plans.features import combined_plays
from downfield.plans.feed_sql import COMBINED_PLAYS_SQL
from downfield.schema import PLAY_COLUMNS
from downfield.sources import tables
from downfield.sources.star_store import StarStore, UnknownLoadMode
from downfield.workspace import new_run_dir, shared_dir, with_known_size


def new_store(spark: SparkSession, job: str) -> StarStore:
    return StarStore(spark, os.path.join(new_run_dir(spark, job), "star"))


def refreshed_store(spark: SparkSession, data_dir: str, job: str = "star") -> StarStore:
    """A new store loaded in refresh mode from the folder's combined plays."""
    store = new_store(spark, job)
    store.load(combined_plays(spark, data_dir), tables.franchises(spark, data_dir), "refresh")
    return store


def season_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshed_store(spark, data_dir, "season-dim").read("season")


def team_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshed_store(spark, data_dir, "team-dim").read("team")


def game_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    store = refreshed_store(spark, data_dir, "game-dim")
    return named_games(store)


def named_games(store: StarStore) -> DataFrame:
    """Game rows with their season year and team codes."""
    seasons = store.read("season").select(F.col("id").alias("season_id"), F.col("year").alias("season"))
    teams = store.read("team")
    return (
        store.read("game")
        .join(seasons, "season_id")
        .join(teams.select(F.col("id").alias("home_team_id"), F.col("team_abbr").alias("home_team")), "home_team_id")
        .join(teams.select(F.col("id").alias("away_team_id"), F.col("team_abbr").alias("away_team")), "away_team_id")
        .select("id", "season_id", "season", "week", "home_team", "away_team", "home_team_id", "away_team_id")
    )


def play_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshed_store(spark, data_dir, "play-fact").read("play").select(*PLAY_COLUMNS)


def play_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined plays the play table cannot hold: no offence team."""
    return star.plays_without_team(combined_plays(spark, data_dir))


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load once in append mode, then refresh; counts after the refresh."""
    plays = with_known_size(combined_plays(spark, data_dir), "combined-plays")
    names = tables.franchises(spark, data_dir)
    store = new_store(spark, "refresh-star")
    store.load(plays, names, "append")
    store.load(plays, names, "refresh")
    return store.counts()


def append_star_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = with_known_size(combined_plays(spark, data_dir), "combined-plays")
    names = tables.franchises(spark, data_dir)
    store = new_store(spark, "append-twice")
    store.load(plays, names, "append")
    store.load(plays, names, "append")
    return store.counts()


def clear_star(spark: SparkSession, data_dir: str) -> DataFrame:
    store = refreshed_store(spark, data_dir, "clear-star")
    store.load(combined_plays(spark, data_dir), tables.franchises(spark, data_dir), "clear")
    return store.counts()


LOAD_MODE_SEQUENCE = ("append", "clear", "refresh", "Refresh", "")


def load_star_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sequence of load modes after one refresh; unknown modes change nothing."""
    plays = with_known_size(combined_plays(spark, data_dir), "combined-plays")
    names = tables.franchises(spark, data_dir)
    store = new_store(spark, "load-modes")
    store.load(plays, names, "refresh")
    rows = []
    for seq, mode in enumerate(LOAD_MODE_SEQUENCE, start=1):
        try:
            store.load(plays, names, mode)
            accepted = True
        except UnknownLoadMode:
            accepted = False
        rows.append((seq, mode, accepted, store.read("play").count()))
    return spark.createDataFrame(rows, "seq int, mode string, accepted boolean, plays bigint")


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2020-2022, then append 2023-2024; team ids after each batch."""
    plays = with_known_size(combined_plays(spark, data_dir), "combined-plays")
    names = tables.franchises(spark, data_dir)
    store = new_store(spark, "incremental-load")
    store.load(plays.filter(F.col("season").between(2020, 2022)), names, "append")
    # The table as it is now stays readable after the append.
    first = store.read("team").select("team_abbr", F.col("id").alias("id_after_first"))
    store.load(plays.filter(F.col("season").between(2023, 2024)), names, "append")
    second = store.read("team").select("team_abbr", F.col("id").alias("id_after_second"))
    return second.join(first, "team_abbr", "left").select("team_abbr", "id_after_first", "id_after_second")


def delete_season_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    store = refreshed_store(spark, data_dir, "delete-season")
    earliest = store.read("season").agg(F.min("year")).first()[0]
    if earliest is not None:
        store.delete_seasons([earliest])
    return store.counts()


def backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the landed season files into star tables loaded from the feed; report what each season gained."""
    store = refreshed_store(spark, data_dir, "backfill")
    return store.backfill(seasons.combine_seasons(spark, data_dir), seasons.quarantine_feed_lines(spark, data_dir), tables.franchises(spark, data_dir))


# --- a refreshed star shared by the read-only jobs -----------------------------

_STORES: dict[str, StarStore] = {}


def stored_star(spark: SparkSession, data_dir: str) -> StarStore:
    """The star tables refreshed from `data_dir`, loaded once and then reused.

    Jobs that only read the star share one refresh per input version; the
    store lives below the work folder and is found again by the version of
    its inputs. A load that was stopped on the way left nothing and is done
    again.
    """
    fp = tables.input_version(spark, data_dir, "play_feed", "franchises")
    key = f"{spark.sparkContext.applicationId}:{fp}"
    if key in _STORES:
        return _STORES[key]
    root = shared_dir(spark, "star", fp)
    store = StarStore(spark, root)
    if not store.is_loaded():
        store.load(combined_plays(spark, data_dir), tables.franchises(spark, data_dir), "refresh")
    _STORES[key] = store
    return store


# --- reference SQL -------------------------------------------------------------

STAR_SQL = COMBINED_PLAYS_SQL + """,
season_t AS (
  SELECT CAST(row_number() OVER (ORDER BY season) AS BIGINT) AS id, season AS year
  FROM (SELECT DISTINCT season FROM combined_plays)
),
team_codes AS (
  SELECT DISTINCT code FROM (
    SELECT home_team AS code FROM combined_plays UNION ALL SELECT away_team FROM combined_plays
    UNION ALL SELECT posteam FROM combined_plays) WHERE code IS NOT NULL
),
team_t AS (
  SELECT CAST(row_number() OVER (ORDER BY c.code) AS BIGINT) AS id, c.code AS team_abbr,
         COALESCE(f.team_name, c.code) AS team_name
  FROM team_codes c LEFT JOIN franchises f ON f.team_abbr = c.code
),
game_keys AS (SELECT DISTINCT season, week, home_team, away_team FROM combined_plays),
game_named AS (
  SELECT CAST(row_number() OVER (ORDER BY g.season, g.week, g.home_team, g.away_team) AS BIGINT) AS id,
         s.id AS season_id, g.season, g.week, g.home_team, g.away_team,
         h.id AS home_team_id, a.id AS away_team_id, h.team_name AS home_name, a.team_name AS away_name
  FROM game_keys g JOIN season_t s ON s.year = g.season
  JOIN team_t h ON h.team_abbr = g.home_team JOIN team_t a ON a.team_abbr = g.away_team
),
play_t AS (
  SELECT CAST(g.id * 10000000 + row_number() OVER (PARTITION BY g.id ORDER BY c.game_id, c.play_id) AS BIGINT) AS id,
         g.id AS game_id, t.id AS posteam_id,
         COALESCE(c.posteam_type, 'unknown') AS posteam_type, COALESCE(c.defteam, 'unknown') AS defteam,
         c.qtr AS quarter, COALESCE(c.quarter_seconds_remaining, 0.0) AS quarter_seconds_remaining,
         CAST(NULL AS INTEGER) AS qtr_seconds_remaining,
         c.down, c.ydstogo, c.yardline_100, c.half_seconds_remaining, c.game_seconds_remaining,
         c.score_differential, c.posteam_timeouts_remaining, c.defteam_timeouts_remaining,
         c.shotgun IS NOT DISTINCT FROM 1 AS shotgun, c.no_huddle IS NOT DISTINCT FROM 1 AS no_huddle,
         c.goal_to_go IS NOT DISTINCT FROM 1 AS goal_to_go, c.play_type, COALESCE(c.time, 'unknown') AS time,
         COALESCE(c.score_differential < 0, false) AS is_losing,
         COALESCE(c.ydstogo <= 3, false) AS short_yardage,
         COALESCE(c.game_seconds_remaining <= 120, false) AS late_game,
         COALESCE(c.ydstogo > 3 AND c.ydstogo <= 7, false) AS medium_yardage,
         COALESCE(c.ydstogo > 7, false) AS long_yardage,
         CASE WHEN c.qtr <= 2 THEN 1 ELSE 0 END AS quarter_half,
         COALESCE(c.half_seconds_remaining <= 120, false) AS clock_pressure,
         COALESCE(c.yardline_100 <= 20, false) AS red_zone,
         c.season, c.game_id AS feed_game_id, c.play_id AS feed_play_id
  FROM combined_plays c
  JOIN game_named g ON g.season = c.season AND g.week = c.week AND g.home_team = c.home_team AND g.away_team = c.away_team
  JOIN team_t t ON t.team_abbr = c.posteam
)"""

SEASON_DIM_SQL = "WITH" + STAR_SQL + "\nSELECT id, year FROM season_t"
TEAM_DIM_SQL = "WITH" + STAR_SQL + "\nSELECT id, team_abbr, team_name FROM team_t"
GAME_DIM_SQL = (
    "WITH" + STAR_SQL + "\nSELECT id, season_id, season, week, home_team, away_team, home_team_id, away_team_id FROM game_named"
)
PLAY_FACT_SQL = "WITH" + STAR_SQL + "\nSELECT * FROM play_t"

_COUNTS_SQL = """
SELECT 'season' AS table_name, {season} AS rows UNION ALL SELECT 'team', {team}
UNION ALL SELECT 'game', {game} UNION ALL SELECT 'play', {play}"""

REFRESH_STAR_SQL = "WITH" + STAR_SQL + _COUNTS_SQL.format(
    season="(SELECT COUNT(*) FROM season_t)",
    team="(SELECT COUNT(*) FROM team_t)",
    game="(SELECT COUNT(*) FROM game_named)",
    play="(SELECT COUNT(*) FROM play_t)",
)
APPEND_STAR_TWICE_SQL = "WITH" + STAR_SQL + _COUNTS_SQL.format(
    season="(SELECT COUNT(*) FROM season_t)",
    team="(SELECT COUNT(*) FROM team_t)",
    game="(SELECT COUNT(*) FROM game_named)",
    play="(SELECT 2 * COUNT(*) FROM play_t)",
)
CLEAR_STAR_SQL = _COUNTS_SQL.format(season="CAST(0 AS BIGINT)", team="0", game="0", play="0")
DELETE_SEASON_CASCADE_SQL = "WITH" + STAR_SQL + _COUNTS_SQL.format(
    season="(SELECT COUNT(*) - 1 FROM season_t)",
    team="(SELECT COUNT(*) FROM team_t)",
    game="(SELECT COUNT(*) FROM game_named WHERE season > (SELECT MIN(year) FROM season_t))",
    play="(SELECT COUNT(*) FROM play_t WHERE season > (SELECT MIN(year) FROM season_t))",
)
LOAD_STAR_MODES_SQL = "WITH" + STAR_SQL + """
SELECT CAST(seq AS INTEGER) AS seq, mode, accepted,
       CASE seq WHEN 1 THEN 2 * n WHEN 2 THEN 0 ELSE n END AS plays
FROM (VALUES (1, 'append', true), (2, 'clear', true), (3, 'refresh', true), (4, 'Refresh', false), (5, '', false))
     AS m(seq, mode, accepted), (SELECT COUNT(*) AS n FROM play_t)
"""

INCREMENTAL_STAR_LOAD_SQL = COMBINED_PLAYS_SQL + """,
batch_codes AS (
  SELECT DISTINCT code, season BETWEEN 2020 AND 2022 AS first_batch FROM (
    SELECT season, home_team AS code FROM combined_plays UNION ALL SELECT season, away_team FROM combined_plays
    UNION ALL SELECT season, posteam FROM combined_plays) WHERE code IS NOT NULL
),
first_ids AS (
  SELECT code, row_number() OVER (ORDER BY code) AS id FROM (SELECT DISTINCT code FROM batch_codes WHERE first_batch)
),
second_ids AS (
  SELECT code, (SELECT COUNT(*) FROM first_ids) + row_number() OVER (ORDER BY code) AS id
  FROM (SELECT DISTINCT code FROM batch_codes WHERE NOT first_batch AND code NOT IN (SELECT code FROM first_ids))
)
SELECT code AS team_abbr, CAST(id AS BIGINT) AS id_after_first, CAST(id AS BIGINT) AS id_after_second FROM first_ids
UNION ALL
SELECT code, CAST(NULL AS BIGINT), CAST(id AS BIGINT) FROM second_ids
"""
INCREMENTAL_STAR_LOAD_SQL = "WITH" + INCREMENTAL_STAR_LOAD_SQL
# Combined plays held back from the play table because no team had the ball.
PLAY_QUARANTINE_SQL = "WITH" + COMBINED_PLAYS_SQL + "\nSELECT * FROM combined_plays WHERE posteam IS NULL"

# Landed plays that lack a key part have no place; of the others, each play not stored yet is added once.
BACKFILL_FROM_FILES_SQL = "WITH" + STAR_SQL + "," + seasons.PARSED_LINES_SQL + """,
candidates AS (
  SELECT l.season, (l.game_id, l.play_id) AS key,
         l.game_id IS NULL OR l.play_id IS NULL OR l.week IS NULL OR l.home_team IS NULL OR l.away_team IS NULL OR l.posteam IS NULL AS is_incomplete,
         p.id IS NOT NULL AS is_stored
  FROM landed l LEFT JOIN play_t p ON p.feed_game_id = l.game_id AND p.feed_play_id = l.play_id
  WHERE l.play_type IN ('pass', 'run', 'punt', 'field_goal') AND l.two_point_attempt IS DISTINCT FROM 1 AND l.season BETWEEN 2020 AND 2024
),
counts AS (
  SELECT season, COUNT(*) AS candidates, COUNT(*) FILTER (WHERE is_incomplete) AS incomplete,
         COUNT(DISTINCT key) FILTER (WHERE NOT is_incomplete AND NOT is_stored) AS added
  FROM candidates GROUP BY season
)
SELECT season, candidates, incomplete, candidates - incomplete - added AS repeated, added,
       added + (SELECT COUNT(*) FROM play_t p WHERE p.season = c.season) AS plays
FROM counts c
"""
