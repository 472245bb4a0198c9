"""Jobs over the combined plays: team tendencies, label sets and situation features.

Combined plays are current plays that pass the cleaning rules, restricted to
the modelled seasons. They are the input of the star load and of training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from downfield.functions.flags import SITUATION_FLAGS, with_situation_flags
from downfield.operators import cleaning, stats
from downfield.operators.current import latest_where
from downfield.plans.feed_sql import COMBINED_PLAYS_SQL
from downfield.schema import PLAY_FEED_COLUMNS
from downfield.sources import tables


def combined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_where(tables.play_feed(spark, data_dir), cleaning.is_combined())


def team_play_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.shares(combined_plays(spark, data_dir), "play_type", "posteam")


TEAM_PLAY_TYPE_SHARES_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """
SELECT posteam, play_type, COUNT(*) AS plays,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY posteam) AS share
FROM combined_plays WHERE posteam IS NOT NULL GROUP BY posteam, play_type
"""
)


def team_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.type_crosstab(combined_plays(spark, data_dir))


TEAM_TYPE_CROSSTAB_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """
SELECT posteam,
       COUNT(*) FILTER (WHERE play_type = 'pass') AS pass,
       COUNT(*) FILTER (WHERE play_type = 'run') AS run,
       COUNT(*) FILTER (WHERE play_type = 'punt') AS punt,
       COUNT(*) FILTER (WHERE play_type = 'field_goal') AS field_goal
FROM combined_plays WHERE posteam IS NOT NULL GROUP BY posteam
"""
)


def run_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.run_pass_rates(combined_plays(spark, data_dir))


RUN_PASS_RATES_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """,
counts AS (
  SELECT posteam, COUNT(*) FILTER (WHERE play_type = 'pass') AS passes,
         COUNT(*) FILTER (WHERE play_type = 'run') AS runs
  FROM combined_plays WHERE posteam IS NOT NULL GROUP BY posteam
)
SELECT posteam, passes, runs, passes + runs AS total,
       CASE WHEN passes + runs > 0 THEN passes / (passes + runs) END AS pass_rate,
       CASE WHEN passes + runs > 0 THEN runs / (passes + runs) END AS run_rate
FROM counts
"""
)


def label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.label_domain(combined_plays(spark, data_dir))


LABEL_DOMAIN_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """
SELECT posteam, list_sort(list_distinct(list(play_type))) AS labels
FROM combined_plays WHERE posteam IS NOT NULL GROUP BY posteam
"""
)


def training_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.training_groups(combined_plays(spark, data_dir))


TRAINING_GROUPS_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """
SELECT posteam, COUNT(*) AS rows FROM combined_plays WHERE posteam IS NOT NULL GROUP BY posteam
"""
)


def team_tendency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.tendency_rates(combined_plays(spark, data_dir))


TEAM_TENDENCY_RATES_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """
SELECT posteam, COUNT(*) AS plays,
       AVG(CASE WHEN ydstogo <= 3 THEN 1 ELSE 0 END) AS team_short_pass_rate,
       AVG(CASE WHEN play_type = 'pass' THEN 1 ELSE 0 END) AS team_pass_rate
FROM combined_plays WHERE posteam IS NOT NULL GROUP BY posteam
"""
)


def team_tendency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each team's pass and short-yardage shares move from season to season."""
    return stats.tendency_trend(combined_plays(spark, data_dir))


TEAM_TENDENCY_TREND_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """,
per_season AS (
  SELECT posteam, season, COUNT(*) AS plays,
         AVG(CASE WHEN ydstogo <= 3 THEN 1 ELSE 0 END) AS short_yardage_rate,
         AVG(CASE WHEN play_type = 'pass' THEN 1 ELSE 0 END) AS pass_rate
  FROM combined_plays WHERE posteam IS NOT NULL GROUP BY posteam, season
)
SELECT posteam, season, plays, short_yardage_rate, pass_rate,
       pass_rate - LAG(pass_rate) OVER (PARTITION BY posteam ORDER BY season NULLS FIRST) AS pass_rate_change
FROM per_season
"""
)


def situation_features_of(plays: DataFrame) -> DataFrame:
    """Combined plays with the eight flags and the two team rates."""
    flagged = with_situation_flags(plays)
    return stats.with_tendency_rates(flagged).select(
        *plays.columns, *SITUATION_FLAGS, "team_short_pass_rate", "team_pass_rate"
    )


def situation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return situation_features_of(combined_plays(spark, data_dir).select(*PLAY_FEED_COLUMNS))


SITUATION_FEATURES_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """,
rates AS (
  SELECT posteam, AVG(CASE WHEN ydstogo <= 3 THEN 1 ELSE 0 END) AS team_short_pass_rate,
         AVG(CASE WHEN play_type = 'pass' THEN 1 ELSE 0 END) AS team_pass_rate
  FROM combined_plays WHERE posteam IS NOT NULL GROUP BY posteam
)
SELECT c.*,
  CASE WHEN score_differential < 0 THEN 1 ELSE 0 END AS is_losing,
  CASE WHEN ydstogo <= 3 THEN 1 ELSE 0 END AS short_yardage,
  CASE WHEN ydstogo > 3 AND ydstogo <= 7 THEN 1 ELSE 0 END AS medium_yardage,
  CASE WHEN ydstogo > 7 THEN 1 ELSE 0 END AS long_yardage,
  CASE WHEN qtr <= 2 THEN 1 ELSE 0 END AS quarter_half,
  CASE WHEN half_seconds_remaining <= 120 THEN 1 ELSE 0 END AS clock_pressure,
  CASE WHEN yardline_100 <= 20 THEN 1 ELSE 0 END AS red_zone,
  CASE WHEN game_seconds_remaining <= 120 THEN 1 ELSE 0 END AS late_game,
  r.team_short_pass_rate, r.team_pass_rate
FROM combined_plays c LEFT JOIN rates r ON c.posteam = r.posteam
"""
)


