"""Jobs over the play feed: current plays, resends, late records and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import current as cur
from downfield.operators import stats
from downfield.plans.feed_sql import CURRENT_PLAYS_SQL
from downfield.schema import PLAY_FEED_COLUMNS
from downfield.sources import tables
from downfield.sources.current_table import CurrentPlaysTable
from downfield.sources.daily_loads import DailyLoads
from downfield.workspace import new_run_dir, shared_dir


def current_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.current_plays(tables.play_feed(spark, data_dir).select(*PLAY_FEED_COLUMNS))


def upsert_play_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into a new current-plays table and return the table."""
    table = CurrentPlaysTable(spark, new_run_dir(spark, "current-plays"))
    table.merge(tables.play_feed(spark, data_dir))
    return table.read()


def daily_feed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day of the feed into a stored table and return the log of the loads.

    The table belongs to this version of the feed: running the job again
    continues a stopped load or finds nothing to do. To load a growing feed,
    give `DailyLoads` a folder of its own and call `load` every day.
    """
    loads = DailyLoads(spark, shared_dir(spark, "daily-loads", tables.input_version(spark, data_dir, "play_feed")))
    loads.load(tables.play_feed(spark, data_dir))
    return loads.log()


DAILY_FEED_LOADS_SQL = """
WITH sent AS (
  SELECT game_id, play_id, CAST(timezone('UTC', ingested_at) AS DATE) AS load_date, COUNT(*) AS n, COUNT(DISTINCT ingested_at) AS versions
  FROM play_feed GROUP BY 1, 2, 3
),
marked AS (SELECT *, load_date = MIN(load_date) OVER (PARTITION BY game_id, play_id) AS is_new FROM sent)
SELECT load_date, CAST(SUM(n) AS BIGINT) AS records, CAST(SUM(n - versions) AS BIGINT) AS copies, COUNT(*) FILTER (WHERE is_new) AS inserted,
       COUNT(*) FILTER (WHERE NOT is_new) AS updated,
       CAST(SUM(COUNT(*) FILTER (WHERE is_new)) OVER (ORDER BY load_date) AS BIGINT) AS plays
FROM marked GROUP BY load_date
"""

UPSERT_PLAY_FEED_SQL = "WITH" + CURRENT_PLAYS_SQL + "\nSELECT * FROM current_plays"


def restated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.restated_plays(tables.play_feed(spark, data_dir).select(*PLAY_FEED_COLUMNS))


def late_play_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.late_records(current_plays(spark, data_dir))


LATE_PLAY_RECORDS_SQL = (
    "WITH"
    + CURRENT_PLAYS_SQL
    + """
SELECT game_id, play_id, game_date,
       CAST(date_diff('day', game_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS days_late
FROM current_plays
WHERE CAST(timezone('UTC', ingested_at) AS DATE) > game_date + INTERVAL 1 DAY
"""
)


def play_type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.frequencies(current_plays(spark, data_dir), "play_type")


PLAY_TYPE_FREQUENCIES_SQL = (
    "WITH"
    + CURRENT_PLAYS_SQL
    + """
SELECT play_type, COUNT(*) AS plays,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, play_type) AS INTEGER) AS rank
FROM current_plays WHERE play_type IS NOT NULL GROUP BY play_type
"""
)


def team_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.frequencies(current_plays(spark, data_dir), "posteam")


TEAM_PLAY_COUNTS_SQL = (
    "WITH"
    + CURRENT_PLAYS_SQL
    + """
SELECT posteam, COUNT(*) AS plays,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, posteam) AS INTEGER) AS rank
FROM current_plays WHERE posteam IS NOT NULL GROUP BY posteam
"""
)


def mean_epa_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mean_epa(current_plays(spark, data_dir))


MEAN_EPA_BY_TEAM_SQL = (
    "WITH"
    + CURRENT_PLAYS_SQL
    + """
SELECT posteam, AVG(epa) AS mean_epa, COUNT(epa) AS plays_with_epa
FROM current_plays WHERE posteam IS NOT NULL GROUP BY posteam
"""
)


def team_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.team_name_lookup(tables.play_feed(spark, data_dir), tables.franchises(spark, data_dir))


TEAM_NAME_LOOKUP_SQL = """
WITH codes AS (
  SELECT DISTINCT code AS team_abbr FROM (
    SELECT home_team AS code FROM play_feed UNION ALL SELECT away_team FROM play_feed
    UNION ALL SELECT posteam FROM play_feed UNION ALL SELECT defteam FROM play_feed)
  WHERE code IS NOT NULL
)
SELECT c.team_abbr, COALESCE(f.team_name, c.team_abbr) AS team_name, f.team_name IS NOT NULL AS in_list
FROM codes c LEFT JOIN franchises f ON c.team_abbr = f.team_abbr
"""


def unknown_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.unknown_team_codes(tables.play_feed(spark, data_dir), tables.franchises(spark, data_dir))


UNKNOWN_TEAM_CODES_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS rid FROM play_feed),
mentions AS (
  SELECT DISTINCT rid, season, code FROM (
    SELECT rid, season, home_team AS code FROM numbered UNION ALL SELECT rid, season, away_team FROM numbered
    UNION ALL SELECT rid, season, posteam FROM numbered UNION ALL SELECT rid, season, defteam FROM numbered)
  WHERE code IS NOT NULL
)
SELECT code AS team_abbr, COUNT(*) AS rows, MIN(season) AS first_season, MAX(season) AS last_season
FROM mentions WHERE code NOT IN (SELECT team_abbr FROM franchises)
GROUP BY code
"""


_RESTATED_VALUE_COLUMNS = sorted(c for c in PLAY_FEED_COLUMNS if c not in ("game_id", "play_id", "ingested_at"))

RESTATED_PLAYS_SQL = """
WITH versions AS (SELECT DISTINCT * FROM play_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at) AS up,
            row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) AS down_rank,
            COUNT(*) OVER (PARTITION BY game_id, play_id) AS versions
  FROM versions
),
first_v AS (SELECT * FROM ranked WHERE up = 1 AND versions >= 2),
last_v AS (SELECT * FROM ranked WHERE down_rank = 1 AND versions >= 2)
SELECT f.game_id, f.play_id, f.versions, f.ingested_at AS first_at, l.ingested_at AS last_at,
       list_filter([%s], lambda x: x IS NOT NULL) AS changed
FROM first_v f JOIN last_v l ON f.game_id = l.game_id AND f.play_id = l.play_id
""" % ", ".join(
    "CASE WHEN f.\"%s\" IS DISTINCT FROM l.\"%s\" THEN '%s' END" % (c, c, c) for c in _RESTATED_VALUE_COLUMNS
)


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fresh each prediction request's play was: the gap from its latest record to the request."""
    return cur.request_latency(tables.prediction_requests(spark, data_dir), current_plays(spark, data_dir))


REQUEST_LATENCY_SQL = (
    "WITH"
    + CURRENT_PLAYS_SQL
    + """
SELECT r.request_id, r.game_id, r.play_id, r.requested_at, c.ingested_at AS latest_ingested_at,
       CAST(epoch_us(r.requested_at) - epoch_us(c.ingested_at) AS DOUBLE) / 1000000.0 AS latency_seconds,
       c.ingested_at > r.requested_at AS updated_after_request
FROM prediction_requests r
LEFT JOIN current_plays c ON r.game_id = c.game_id AND r.play_id = c.play_id
"""
)
