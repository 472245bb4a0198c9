"""Declared schemas of the inputs, the landed season rows and the star tables.

Stored tables are always read with these schemas, so an emptied table stays
queryable and a file never decides a column's type by inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()


def _struct(fields, nullable=True):
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


# One play record as the feed delivers it.
PLAY_FEED_FIELDS = [
    ("game_id", _S),
    ("play_id", _L),
    ("season", _I),
    ("season_type", _S),
    ("week", _I),
    ("game_date", T.DateType()),
    ("home_team", _S),
    ("away_team", _S),
    ("posteam", _S),
    ("posteam_type", _S),
    ("defteam", _S),
    ("qtr", _I),
    ("time", _S),
    ("quarter_seconds_remaining", _D),
    ("half_seconds_remaining", _I),
    ("game_seconds_remaining", _I),
    ("down", _I),
    ("ydstogo", _D),
    ("yardline_100", _D),
    ("goal_to_go", _I),
    ("score_differential", _D),
    ("posteam_timeouts_remaining", _I),
    ("defteam_timeouts_remaining", _I),
    ("shotgun", _I),
    ("no_huddle", _I),
    ("two_point_attempt", _I),
    ("play_type", _S),
    ("yards_gained", _D),
    ("epa", _D),
    ("desc", _S),
    ("ingested_at", T.TimestampType()),
]
PLAY_FEED_SCHEMA = _struct(PLAY_FEED_FIELDS)
PLAY_FEED_COLUMNS = [n for n, _ in PLAY_FEED_FIELDS]

# Columns of a parsed season-file row, in output order. `source_file` and
# `line_no` name the origin; `season` always comes from the file name.
LANDED_FIELDS = [
    ("source_file", _S),
    ("line_no", _L),
    ("game_id", _S),
    ("play_id", _L),
    ("season", _I),
    ("season_type", _S),
    ("week", _I),
    ("home_team", _S),
    ("away_team", _S),
    ("posteam", _S),
    ("posteam_type", _S),
    ("defteam", _S),
    ("qtr", _I),
    ("time", _S),
    ("quarter_seconds_remaining", _D),
    ("half_seconds_remaining", _I),
    ("game_seconds_remaining", _I),
    ("down", _I),
    ("ydstogo", _D),
    ("yardline_100", _D),
    ("goal_to_go", _I),
    ("score_differential", _D),
    ("posteam_timeouts_remaining", _I),
    ("defteam_timeouts_remaining", _I),
    ("shotgun", _I),
    ("no_huddle", _I),
    ("two_point_attempt", _I),
    ("play_type", _S),
    ("yards_gained", _D),
    ("epa", _D),
    ("desc", _S),
    ("wp", _D),
]
LANDED_SCHEMA = _struct(LANDED_FIELDS)
LANDED_COLUMNS = [n for n, _ in LANDED_FIELDS]
LANDED_TYPES = dict(LANDED_FIELDS)

# Header names a season file is expected to carry: every parsed column except
# the origin columns, the file-name season and the optional `wp`.
EXPECTED_HEADER_COLUMNS = [
    n for n in LANDED_COLUMNS if n not in ("source_file", "line_no", "season", "wp")
]

SEASON_SCHEMA = _struct([("id", _L), ("year", _I)], nullable=False)
TEAM_SCHEMA = _struct([("id", _L), ("team_abbr", _S), ("team_name", _S)], nullable=False)
GAME_SCHEMA = _struct(
    [
        ("id", _L),
        ("season_id", _L),
        ("week", _I),
        ("home_team_id", _L),
        ("away_team_id", _L),
    ],
    nullable=False,
)

# The stored play row. Besides the situation columns it keeps the feed's own
# keys so a stored play can be traced back to its record.
PLAY_FIELDS = [
    ("id", _L, False),
    ("game_id", _L, False),
    ("posteam_id", _L, False),
    ("posteam_type", _S, False),
    ("defteam", _S, False),
    ("quarter", _I, False),
    ("quarter_seconds_remaining", _D, False),
    ("qtr_seconds_remaining", _I, True),
    ("down", _I, True),
    ("ydstogo", _D, True),
    ("yardline_100", _D, True),
    ("half_seconds_remaining", _I, True),
    ("game_seconds_remaining", _I, True),
    ("score_differential", _D, True),
    ("posteam_timeouts_remaining", _I, True),
    ("defteam_timeouts_remaining", _I, True),
    ("shotgun", _B, False),
    ("no_huddle", _B, False),
    ("goal_to_go", _B, False),
    ("play_type", _S, False),
    ("time", _S, False),
    ("is_losing", _B, False),
    ("short_yardage", _B, False),
    ("late_game", _B, False),
    ("medium_yardage", _B, False),
    ("long_yardage", _B, False),
    ("quarter_half", _I, True),
    ("clock_pressure", _B, False),
    ("red_zone", _B, False),
    ("season", _I, True),
    ("feed_game_id", _S, True),
    ("feed_play_id", _L, True),
]
PLAY_SCHEMA = T.StructType([T.StructField(n, t, nl) for n, t, nl in PLAY_FIELDS])
PLAY_COLUMNS = [n for n, _, _ in PLAY_FIELDS]

# A line of a season file that could not be parsed.
REJECTED_LINE_SCHEMA = _struct([("source_file", _S), ("line_no", _L), ("line", _S), ("reason", _S)])

DAILY_LOAD_SCHEMA = T.StructType(
    [T.StructField("load_date", T.DateType())] + [T.StructField(n, T.LongType()) for n in ("records", "copies", "inserted", "updated", "plays")]
)

STAR_SCHEMAS = {
    "season": SEASON_SCHEMA,
    "team": TEAM_SCHEMA,
    "game": GAME_SCHEMA,
    "play": PLAY_SCHEMA,
}
# Load order: a table is written only after the tables it points to.
STAR_TABLES = ("season", "team", "game", "play")
