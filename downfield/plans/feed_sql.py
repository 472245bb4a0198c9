"""SQL building blocks stating, independently of the DataFrame code, what the
feed-derived tables hold. Used as reference results in tests."""

CURRENT_PLAYS_SQL = """
current_plays AS (
  SELECT * FROM play_feed
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
)"""

COMBINED_PLAYS_SQL = CURRENT_PLAYS_SQL + """,
cleaned_plays AS (
  SELECT * FROM current_plays
  WHERE play_type IN ('pass', 'run', 'punt', 'field_goal')
    AND two_point_attempt IS DISTINCT FROM 1
),
combined_plays AS (
  SELECT * FROM cleaned_plays WHERE season BETWEEN 2020 AND 2024
)"""
