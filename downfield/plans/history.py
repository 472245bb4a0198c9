"""Jobs that follow plays through time: their versions, drives, and what was known or called before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downfield.operators import drives, versions
from downfield.plans.features import combined_plays
from downfield.plans.feed import current_plays
from downfield.plans.feed_sql import COMBINED_PLAYS_SQL, CURRENT_PLAYS_SQL
from downfield.schema import PLAY_FEED_COLUMNS
from downfield.sources import tables
from downfield.workspace import new_run_dir


def play_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of all play versions and return it."""
    path = new_run_dir(spark, "play-versions")
    versions.play_versions(tables.play_feed(spark, data_dir).select(*PLAY_FEED_COLUMNS)).write.parquet(path)
    return spark.read.parquet(path)


_VALUES = ", ".join(f'"{c}"' for c in PLAY_FEED_COLUMNS if c not in ("game_id", "play_id", "ingested_at"))

PLAY_VERSIONS_SQL = f"""
WITH marked AS (
  SELECT *, row_number() OVER play = 1 OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER play AS is_new
  FROM play_feed WINDOW play AS (PARTITION BY game_id, play_id ORDER BY ingested_at)
)
SELECT game_id, play_id, CAST(row_number() OVER play AS INTEGER) AS version, ingested_at AS valid_from,
       lead(ingested_at) OVER play AS valid_to, {_VALUES}
FROM marked WHERE is_new WINDOW play AS (PARTITION BY game_id, play_id ORDER BY ingested_at)
"""


def answers_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requests made while the feed was settling got an answer that has changed since."""
    return versions.answers_then_and_now(tables.read_table(spark, data_dir, "live_requests"), tables.play_feed(spark, data_dir))


ANSWERS_THEN_AND_NOW_SQL = """
WITH records AS (
  SELECT DISTINCT game_id, play_id, ingested_at,
         CASE WHEN play_type IN ('pass', 'run', 'punt', 'field_goal') AND two_point_attempt IS DISTINCT FROM 1
               AND season BETWEEN 2020 AND 2024 AND posteam IS NOT NULL THEN play_type END AS answer
  FROM play_feed
),
found AS (
  SELECT r.request_id,
         (SELECT answer FROM records p WHERE p.game_id = r.game_id AND p.play_id = r.play_id AND p.ingested_at <= r.requested_at
          ORDER BY ingested_at DESC LIMIT 1) AS actual_then,
         (SELECT answer FROM records p WHERE p.game_id = r.game_id AND p.play_id = r.play_id ORDER BY ingested_at DESC LIMIT 1) AS actual_now,
         (SELECT COUNT(*) FROM records p WHERE p.game_id = r.game_id AND p.play_id = r.play_id AND p.ingested_at > r.requested_at) AS newer_versions
  FROM live_requests r
)
SELECT request_id, actual_then, actual_now, actual_then IS DISTINCT FROM actual_now AS changed, newer_versions FROM found
"""


def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drives of all games."""
    return drives.drive_summaries(current_plays(spark, data_dir))


DRIVE_SUMMARIES_SQL = (
    "WITH"
    + CURRENT_PLAYS_SQL
    + """,
sides AS (
  SELECT *, CASE WHEN qtr <= 2 THEN 'first' WHEN qtr <= 4 THEN 'second' ELSE CAST(qtr AS VARCHAR) END AS half
  FROM current_plays WHERE posteam IS NOT NULL
),
starts AS (
  SELECT *, play_type IS NOT DISTINCT FROM 'kickoff' OR posteam IS DISTINCT FROM lag(posteam) OVER game
            OR half IS DISTINCT FROM lag(half) OVER game AS is_start
  FROM sides WINDOW game AS (PARTITION BY game_id ORDER BY play_id)
),
numbered AS (SELECT *, COUNT(*) FILTER (WHERE is_start) OVER (PARTITION BY game_id ORDER BY play_id) AS n FROM starts),
kept AS (SELECT * FROM numbered WHERE play_type IN ('pass', 'run', 'punt', 'field_goal') AND two_point_attempt IS DISTINCT FROM 1)
SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY n) AS INTEGER) AS drive, posteam,
       (list(yardline_100 ORDER BY play_id))[1] AS start_yardline, COUNT(*) AS plays,
       COUNT(*) FILTER (WHERE play_type = 'pass') AS passes, COUNT(*) FILTER (WHERE play_type = 'run') AS runs,
       SUM(COALESCE(yards_gained, 0)) AS yards, (list(play_type ORDER BY play_id DESC))[1] AS last_type
FROM kept GROUP BY game_id, n, posteam
"""
)


def play_calling_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the offence team had called before each combined play."""
    return drives.calling_history(combined_plays(spark, data_dir))


PLAY_CALLING_HISTORY_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """
SELECT p.game_id, p.play_id, p.posteam, lag(p.play_type) OVER game AS previous_type,
       COUNT(*) OVER earlier AS game_plays, AVG(CAST(p.play_type = 'pass' AS INTEGER)) OVER earlier AS game_pass_share,
       COUNT(*) OVER past AS past_plays, AVG(CAST(p.play_type = 'pass' AS INTEGER)) OVER past AS past_pass_share
FROM combined_plays p WHERE p.posteam IS NOT NULL
WINDOW game AS (PARTITION BY game_id, posteam ORDER BY play_id),
       earlier AS (PARTITION BY game_id, posteam ORDER BY play_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       past AS (PARTITION BY posteam ORDER BY game_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
)
