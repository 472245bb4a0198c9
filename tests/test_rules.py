"""Cleaning rules, situation flags, team rates and text formats on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from downfield.functions.flags import SITUATION_FLAGS, with_situation_flags
from downfield.functions.text import play_label
from downfield.operators import cleaning, current, stats

COLS = (
    "play_id long, posteam string, play_type string, two_point_attempt int, ydstogo double, yardline_100 double, "
    "qtr int, half_seconds_remaining int, game_seconds_remaining int, score_differential double"
)
# Threshold rows: each sits on or just past a flag boundary; the last four are dropped by cleaning.
ROWS = [
    (1, "PHI", "pass", 0, 3.0, 20.0, 2, 120, 1920, -1.0),
    (2, "PHI", "run", 0, 4.0, 21.0, 2, 121, 1921, 0.0),
    (3, "PHI", "punt", 0, 7.0, 60.0, 4, 120, 120, 3.0),
    (4, "PHI", "pass", None, 8.0, 75.0, 4, 121, 121, None),
    (5, "LA", "field_goal", 0, 10.0, 15.0, 5, 90, 90, 0.0),
    (6, "LA", "punt", 0, None, None, 3, 1800, 1800, -7.0),
    (7, "PHI", "pass", 1, 2.0, 2.0, 4, 30, 30, -2.0),
    (8, "LA", "kickoff", 0, 0.0, 35.0, 1, 1800, 3600, 0.0),
    (9, None, None, None, 0.0, None, 1, 1800, 3600, None),
    (10, "PHI", "Pass", 0, 10.0, 75.0, 1, 1700, 3500, 0.0),
]
EXPECTED_FLAGS = {
    1: (1, 1, 0, 0, 1, 1, 1, 0),
    2: (0, 0, 1, 0, 1, 0, 0, 0),
    3: (0, 0, 1, 0, 0, 1, 0, 1),
    4: (0, 0, 0, 1, 0, 0, 0, 0),
    5: (0, 0, 0, 1, 0, 1, 1, 1),
    6: (1, 0, 0, 0, 0, 0, 0, 0),
}
# Order of EXPECTED_FLAGS: is_losing, short, medium, long, quarter_half, clock_pressure, red_zone, late_game.
ORDER = ("is_losing", "short_yardage", "medium_yardage", "long_yardage", "quarter_half", "clock_pressure", "red_zone", "late_game")


def test_cleaning_keeps_null_two_point_and_exact_types(spark):
    df = spark.createDataFrame(ROWS, COLS)
    kept = sorted(r.play_id for r in cleaning.clean(df).collect())
    assert kept == [1, 2, 3, 4, 5, 6]


def test_flags_and_null_inputs(spark):
    df = with_situation_flags(cleaning.clean(spark.createDataFrame(ROWS, COLS)))
    assert set(SITUATION_FLAGS) == set(ORDER)
    for r in df.collect():
        assert tuple(r[c] for c in ORDER) == EXPECTED_FLAGS[r.play_id]


def test_team_rates(spark):
    df = cleaning.clean(spark.createDataFrame(ROWS, COLS))
    rates = {r.posteam: r for r in stats.tendency_rates(df).collect()}
    assert rates["PHI"].team_short_pass_rate == 0.25 and rates["PHI"].team_pass_rate == 0.5
    assert rates["LA"].team_short_pass_rate == 0.0 and rates["LA"].team_pass_rate == 0.0
    rp = {r.posteam: r for r in stats.run_pass_rates(df).collect()}
    assert abs(rp["PHI"].pass_rate - 2 / 3) < 1e-12 and abs(rp["PHI"].run_rate - 1 / 3) < 1e-12
    assert rp["LA"].total == 0 and rp["LA"].pass_rate is None and rp["LA"].run_rate is None


def test_with_rates_leaves_null_team_null(spark):
    df = spark.createDataFrame(ROWS, COLS)
    out = {r.play_id: r for r in stats.with_tendency_rates(df).collect()}
    assert out[9].team_pass_rate is None


def test_play_label_formats_numbers_and_nulls(spark):
    df = spark.createDataFrame([(2, "02:00", None, 10.0, 35.0), (1, "15:00", 3, 2.5, None)],
                               "q int, t string, d int, y double, l double")
    got = [r[0] for r in df.select(play_label(F.col("q"), F.col("t"), F.col("d"), F.col("y"), F.col("l"))).collect()]
    assert got == ["Q2 / 02:00 - &10 @ 35 yd line", "Q1 / 15:00 - 3&2.5 @  yd line"]


def _feed_rows():
    t0 = dt.datetime(2024, 9, 8, 20, 0, 0)
    base = dict(game_id="G1", season=2024, game_date=dt.date(2024, 9, 8), epa=0.5, play_type="pass", desc="a, \"b\"")
    rows = []
    for pid, ts, epa, ptype in [
        (1, t0, 0.5, "pass"),
        (1, t0, 0.5, "pass"),  # identical resend
        (1, t0 + dt.timedelta(days=3), -0.25, "no_play"),  # restated later
        (2, t0, 1.0, "run"),
    ]:
        rows.append((base["game_id"], pid, base["season"], base["game_date"], epa, ptype, base["desc"], ts))
    return rows


FEED = "game_id string, play_id long, season int, game_date date, epa double, play_type string, desc string, ingested_at timestamp"


def test_latest_version_and_idempotent_merge(spark):
    feed = spark.createDataFrame(_feed_rows(), FEED)
    latest = {r.play_id: r for r in current.latest_per_key(feed).collect()}
    assert latest[1].play_type == "no_play" and latest[2].play_type == "run"
    once = current.merge_latest(current.latest_per_key(feed), feed)
    twice = current.merge_latest(once, feed.filter("play_id = 1"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_restated_lists_changed_columns(spark):
    feed = spark.createDataFrame(_feed_rows(), FEED)
    rows = current.restated_plays(feed).collect()
    assert len(rows) == 1 and rows[0].versions == 2
    assert rows[0].changed == ["epa", "play_type"]


def test_late_records_use_utc_day(spark):
    feed = spark.createDataFrame(_feed_rows(), FEED)
    late = current.late_records(current.latest_per_key(feed)).collect()
    assert [(r.play_id, r.days_late) for r in late] == [(1, 3)]


def test_latest_where_counts_records_that_do_not_qualify(spark):
    t = lambda hour: dt.datetime(2023, 10, 1, hour)
    rows = [("a", 1, t(1), "run", 5), ("a", 1, t(2), None, 6), ("a", 2, t(1), None, 7), ("a", 2, t(3), "run", 8), ("a", 3, t(1), "punt", 9)]
    feed = spark.createDataFrame(rows, "game_id string, play_id int, ingested_at timestamp, play_type string, down int")
    found = current.latest_where(feed, F.col("play_type") == "run")
    assert found.columns == feed.columns and [tuple(r) for r in found.collect()] == [rows[3]]
