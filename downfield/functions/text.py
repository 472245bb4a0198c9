"""Display texts of games and plays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(c: Column) -> Column:
    """A number as text without a trailing `.0` (10.0 prints 10, 2.5 stays 2.5)."""
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def blank_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def game_label(week: Column, home_name: Column, away_name: Column) -> Column:
    """`Week <w>: <home> vs <away>`, the game list label."""
    return F.format_string("Week %d: %s vs %s", week, home_name, away_name)


def game_heading(week: Column, home_name: Column, away_name: Column) -> Column:
    """`<home> vs <away> (Week <w>)`."""
    return F.format_string("%s vs %s (Week %d)", home_name, away_name, week)


def game_display(week: Column, year: Column, home_name: Column, away_name: Column) -> Column:
    """`<home> vs <away> (Week <w>, <year>)`, the admin name of a game."""
    return F.format_string("%s vs %s (Week %d, %d)", home_name, away_name, week, year)


def play_label(quarter: Column, time: Column, down: Column, ydstogo: Column, yardline_100: Column) -> Column:
    """`Q<quarter> / <time> - <down>&<ydstogo> @ <yardline_100> yd line`; a null piece prints nothing."""
    return F.concat(
        F.lit("Q"),
        blank_if_null(quarter.cast("string")),
        F.lit(" / "),
        blank_if_null(time),
        F.lit(" - "),
        blank_if_null(down.cast("string")),
        F.lit("&"),
        blank_if_null(number_text(ydstogo)),
        F.lit(" @ "),
        blank_if_null(number_text(yardline_100)),
        F.lit(" yd line"),
    )


def play_display(posteam: Column, game_id: Column, quarter: Column, down: Column) -> Column:
    """`<abbr> Play in Game <game id> (Q<q>, Down <d>)`; a null down prints `None`."""
    return F.concat(
        posteam,
        F.lit(" Play in Game "),
        game_id.cast("string"),
        F.lit(" (Q"),
        F.coalesce(quarter.cast("string"), F.lit("None")),
        F.lit(", Down "),
        F.coalesce(down.cast("string"), F.lit("None")),
        F.lit(")"),
    )
