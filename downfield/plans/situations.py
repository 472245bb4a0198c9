"""Jobs about situations: what teams call in them, when field goals succeed, and how situations drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.config import COMBINED_FIRST_SEASON, COMBINED_LAST_SEASON
from downfield.operators import cleaning, situations
from downfield.plans.features import combined_plays
from downfield.plans.feed import current_plays
from downfield.plans.feed_sql import COMBINED_PLAYS_SQL, CURRENT_PLAYS_SQL

MADE = "field goal is GOOD"
DRIFTING = [
    "down", "ydstogo", "yardline_100", "qtr", "game_seconds_remaining", "score_differential", "shotgun", "no_huddle",
    "goal_to_go", "defteam_timeouts_remaining", "posteam_timeouts_remaining", "half_seconds_remaining", "quarter_seconds_remaining",
]


def situation_tendencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return situations.situation_tendencies(combined_plays(spark, data_dir))


SITUATION_TENDENCIES_SQL = (
    "WITH"
    + COMBINED_PLAYS_SQL
    + """,
known AS (
  SELECT posteam, down, CASE WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 7 THEN 'medium' ELSE 'long' END AS distance,
         yardline_100 <= 20 AS red_zone, play_type
  FROM combined_plays WHERE posteam IS NOT NULL AND down IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
),
team AS (SELECT *, COUNT(*) AS plays FROM known GROUP BY ALL),
league AS (SELECT down, distance, red_zone, play_type, COUNT(*) AS plays FROM known GROUP BY ALL)
SELECT t.posteam, t.down, t.distance, t.red_zone, t.play_type, t.plays,
       t.plays / SUM(t.plays) OVER (PARTITION BY t.posteam, t.down, t.distance, t.red_zone) AS share,
       l.plays / (SELECT SUM(plays) FROM league a WHERE a.down = t.down AND a.distance = t.distance AND a.red_zone = t.red_zone) AS league_share,
       CAST(row_number() OVER (PARTITION BY t.posteam, t.down, t.distance, t.red_zone ORDER BY t.plays DESC, t.play_type) AS INTEGER) AS rank
FROM team t JOIN league l USING (down, distance, red_zone, play_type)
"""
)


def field_goal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a field goal succeeds from each yard line, never rising with distance."""
    tries = current_plays(spark, data_dir).where((F.col("play_type") == "field_goal") & F.col("yardline_100").isNotNull())
    return situations.falling_rates(tries, "yardline_100", F.contains("desc", F.lit(MADE)))


# The fitted value at a place is the least, over all starts before it, of the greatest share from there to any end after it.
FIELD_GOAL_RANGE_SQL = (
    "WITH"
    + CURRENT_PLAYS_SQL
    + """,
c AS (
  SELECT yardline_100, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE contains("desc", 'field goal is GOOD')) AS made
  FROM current_plays WHERE play_type = 'field_goal' AND yardline_100 IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT a.yardline_100 AS first, b.yardline_100 AS last, SUM(m.made) / SUM(m.attempts) AS share
  FROM c a JOIN c b ON b.yardline_100 >= a.yardline_100 JOIN c m ON m.yardline_100 BETWEEN a.yardline_100 AND b.yardline_100
  GROUP BY ALL
),
most AS (
  SELECT c.yardline_100, first, MAX(share) AS share FROM c JOIN shares ON c.yardline_100 BETWEEN first AND last GROUP BY ALL
)
SELECT yardline_100, attempts, made, MIN(share) AS probability FROM c JOIN most USING (yardline_100) GROUP BY ALL
"""
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each team's situations have moved from those of the seasons that its model was trained on."""
    plays = cleaning.clean(current_plays(spark, data_dir)).where(F.col("posteam").isNotNull() & (F.col("season") >= COMBINED_FIRST_SEASON))
    return situations.distribution_shift(plays, "posteam", DRIFTING, F.col("season") > COMBINED_LAST_SEASON)


FEATURE_DRIFT_SQL = (
    "WITH"
    + CURRENT_PLAYS_SQL
    + f""",
p AS (
  SELECT posteam, season > 2024 AS is_new, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in DRIFTING)}
  FROM current_plays WHERE play_type IN ('pass', 'run', 'punt', 'field_goal') AND two_point_attempt IS DISTINCT FROM 1
   AND season >= 2020 AND posteam IS NOT NULL
),
cells AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(DRIFTING)}))),
totals AS (
  SELECT posteam, feature, COUNT(v) FILTER (WHERE NOT is_new) AS old_values, COUNT(v) FILTER (WHERE is_new) AS new_values
  FROM cells GROUP BY ALL
),
steps AS (
  SELECT posteam, feature, v, COUNT(*) FILTER (WHERE NOT is_new) AS o, COUNT(*) FILTER (WHERE is_new) AS n
  FROM cells WHERE v IS NOT NULL GROUP BY ALL
),
running AS (
  SELECT posteam, feature, SUM(o) OVER upto AS o, SUM(n) OVER upto AS n FROM steps
  WINDOW upto AS (PARTITION BY posteam, feature ORDER BY v)
)
SELECT t.posteam, t.feature, t.old_values, t.new_values,
       MAX(CASE WHEN old_values > 0 AND new_values > 0 THEN abs(o / old_values - n / new_values) END) AS distance
FROM totals t LEFT JOIN running r USING (posteam, feature) GROUP BY ALL
"""
)
