"""Situation flags derived from the pre-snap state of a play.

Each flag is an integer 0 or 1 and never null: a missing input gives 0.
Thresholds are parameters with the modelled values as defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def is_losing(score_differential="score_differential") -> Column:
    return _flag(F.col(score_differential) < 0)


def short_yardage(ydstogo="ydstogo", short=3) -> Column:
    return _flag(F.col(ydstogo) <= short)


def medium_yardage(ydstogo="ydstogo", short=3, long=7) -> Column:
    return _flag((F.col(ydstogo) > short) & (F.col(ydstogo) <= long))


def long_yardage(ydstogo="ydstogo", long=7) -> Column:
    return _flag(F.col(ydstogo) > long)


def quarter_half(qtr="qtr") -> Column:
    """1 in the first half; 0 in the second half and in overtime."""
    return _flag(F.col(qtr) <= 2)


def clock_pressure(half_seconds_remaining="half_seconds_remaining", seconds=120) -> Column:
    return _flag(F.col(half_seconds_remaining) <= seconds)


def red_zone(yardline_100="yardline_100", yards=20) -> Column:
    return _flag(F.col(yardline_100) <= yards)


def late_game(game_seconds_remaining="game_seconds_remaining", seconds=120) -> Column:
    return _flag(F.col(game_seconds_remaining) <= seconds)


def is_pass(play_type="play_type") -> Column:
    """Binary pass label: 1 for a pass, 0 for anything else."""
    return _flag(F.col(play_type) == "pass")


# Flag names in the order they are added to a play.
SITUATION_FLAGS = (
    "is_losing",
    "short_yardage",
    "medium_yardage",
    "long_yardage",
    "quarter_half",
    "clock_pressure",
    "red_zone",
    "late_game",
)


def situation_flag_columns() -> dict[str, Column]:
    return {
        "is_losing": is_losing(),
        "short_yardage": short_yardage(),
        "medium_yardage": medium_yardage(),
        "long_yardage": long_yardage(),
        "quarter_half": quarter_half(),
        "clock_pressure": clock_pressure(),
        "red_zone": red_zone(),
        "late_game": late_game(),
    }


def with_situation_flags(df: DataFrame) -> DataFrame:
    """Add the eight flags as one projection."""
    return df.withColumns(situation_flag_columns())
