"""Versions, answers, drives and situations on built rows, with expected values worked out by hand."""

import datetime as dt

from downfield.operators import drives, situations, versions
from downfield.schema import PLAY_FEED_COLUMNS, PLAY_FEED_SCHEMA
from pyspark.sql import functions as F


def at(hour):
    return dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def plays(spark, *rows, **common):
    """Feed records; what a row does not give is as in `common`, else null."""
    base = {"game_id": "g", "season": 2023, "posteam": "AAA", "qtr": 1, "play_type": "pass", "ingested_at": at(0), "game_date": dt.date(2023, 10, 1), **common}
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in PLAY_FEED_COLUMNS) for r in rows], PLAY_FEED_SCHEMA)


def rows(table, *columns):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=repr)


def test_versions_continue_while_nothing_changes(spark):
    sent = [(1, 0, 0.5), (1, 0, 0.5), (1, 2, 0.5), (1, 3, 0.7), (1, 4, 0.5), (2, 1, None), (2, 9, None)]
    found = versions.play_versions(plays(spark, *({"play_id": p, "ingested_at": at(h), "epa": epa} for p, h, epa in sent)))
    hours = lambda c: (F.unix_timestamp(c) - F.lit(int(at(0).timestamp()))) / 3600
    assert rows(found, "play_id", "version", hours("valid_from"), hours("valid_to"), "epa") == [(1, 1, 0, 3, 0.5), (1, 2, 3, 4, 0.7), (1, 3, 4, None, 0.5), (2, 1, 1, None, None)]


def test_answers_as_of_the_request(spark):
    feed = plays(
        spark,
        {"play_id": 1, "ingested_at": at(1)},
        {"play_id": 1, "ingested_at": at(5), "play_type": "run"},
        {"play_id": 1, "ingested_at": at(5), "play_type": "run"},
        {"play_id": 2, "ingested_at": at(1), "two_point_attempt": 1},
        {"play_id": 3, "ingested_at": at(1)},
        {"play_id": 3, "ingested_at": at(2), "posteam": None},
    )
    asked = [(1, "g", 1, 0), (2, "g", 1, 1), (3, "g", 1, 5), (4, "g", 2, 3), (5, "g", 3, 1), (6, "g", 9, 1), (7, None, 1, 1), (8, "g", 1, 1)]
    requests = spark.createDataFrame([(i, g, p, at(h)) for i, g, p, h in asked], "request_id bigint, game_id string, play_id bigint, requested_at timestamp")
    assert [tuple(r) for r in versions.answers_then_and_now(requests, feed).orderBy("request_id").collect()] == [
        (1, None, "run", True, 2),
        (2, "pass", "run", True, 1),
        (3, "run", "run", False, 0),
        (4, None, None, False, 0),
        (5, "pass", None, True, 1),
        (6, None, None, False, 0),
        (7, None, None, False, 0),
        (8, "pass", "run", True, 1),
    ]


def test_drives_start_with_kickoffs_teams_and_halves(spark):
    game = [
        (1, "AAA", 1, "kickoff", None, 0), (2, "AAA", 1, "pass", 75, 5), (3, None, 1, None, None, None), (4, "AAA", 2, "run", 70, None),
        (5, "BBB", 2, "no_play", 60, 0), (6, "BBB", 2, "punt", None, 0), (7, "AAA", 2, "run", 50, 2), (8, "AAA", 3, "run", 48, 1),
        (9, "AAA", 5, "pass", 40, 3), (10, "AAA", 6, "field_goal", 30, 0), (11, "CCC", 6, "kickoff", None, 0),
    ]
    table = plays(spark, *({"play_id": i, "posteam": p, "qtr": q, "play_type": k, "yardline_100": y and float(y), "yards_gained": None if g is None else float(g)} for i, p, q, k, y, g in game))
    assert [tuple(r)[1:] for r in drives.drive_summaries(table).orderBy("drive").collect()] == [
        (1, "AAA", 75.0, 2, 1, 1, 5.0, "run"),
        (2, "BBB", None, 1, 0, 0, 0.0, "punt"),
        (3, "AAA", 50.0, 1, 0, 1, 2.0, "run"),
        (4, "AAA", 48.0, 1, 0, 1, 1.0, "run"),
        (5, "AAA", 40.0, 1, 1, 0, 3.0, "pass"),
        (6, "AAA", 30.0, 1, 0, 0, 0.0, "field_goal"),
    ]


def test_history_looks_only_back(spark):
    day = lambda n: dt.date(2023, 10, n)
    called = [("g1", 1, 1, "pass"), ("g1", 5, 1, "run"), ("g1", 7, 1, "punt"), ("g0", 9, 1, "pass"), ("g2", 1, 2, "run")]
    table = plays(spark, *({"game_id": g, "play_id": p, "game_date": day(d), "play_type": k} for g, p, d, k in called), {"game_id": "g1", "play_id": 2, "posteam": "BBB"})
    found = {tuple(r)[:2]: tuple(r)[3:] for r in drives.calling_history(table).collect()}
    assert found[("g1", 1)] == (None, 0, None, 0, None) and found[("g1", 7)] == ("run", 2, 0.5, 0, None)
    assert found[("g1", 2)] == (None, 0, None, 0, None) and found[("g2", 1)] == (None, 0, None, 4, 0.5)


def test_tendencies_of_teams_and_league(spark):
    called = [("AAA", "run", 3), ("AAA", "pass", 1), ("AAA", "run", 2), ("BBB", "pass", 3), ("BBB", "pass", 8), ("BBB", "pass", None)]
    table = plays(spark, *({"play_id": i, "posteam": p, "play_type": k, "down": 1, "yardline_100": 20.0, "ydstogo": y and float(y)} for i, (p, k, y) in enumerate(called)))
    found = rows(situations.situation_tendencies(table), "posteam", "distance", "red_zone", "play_type", "plays", "share", "league_share", "rank")
    assert found == [
        ("AAA", "short", True, "pass", 1, 1 / 3, 0.5, 2),
        ("AAA", "short", True, "run", 2, 2 / 3, 0.5, 1),
        ("BBB", "long", True, "pass", 1, 1.0, 1.0, 1),
        ("BBB", "short", True, "pass", 1, 1.0, 0.5, 1),
    ]


def test_rates_never_rise(spark):
    kicks = {10: "1111", 20: "0111", 25: "1", 30: "1100", 40: "0", 50: "10", 60: "0"}
    table = spark.createDataFrame([(float(y), hit) for y, hits in kicks.items() for hit in hits], "yards double, hit string")
    found = dict(rows(situations.falling_rates(table, "yards", F.col("hit") == "1"), "yards", "probability"))
    assert found == {10: 1.0, 20: 4 / 5, 25: 4 / 5, 30: 0.5, 40: 1 / 3, 50: 1 / 3, 60: 0.0}
    assert situations.falling_rates(table.limit(0), "yards", F.col("hit") == "1").count() == 0


def test_shift_of_a_distribution(spark):
    values = [("A", False, 1.0), ("A", False, 2.0), ("A", False, None), ("A", True, 2.0), ("A", True, 3.0), ("B", True, 1.0)]
    table = spark.createDataFrame([(*v, 5) for v in values], "team string, later boolean, x double, y int")
    found = rows(situations.distribution_shift(table, "team", ["x", "y"], F.col("later")), "team", "feature", "old_values", "new_values", "distance")
    assert found == [("A", "x", 2, 2, 0.5), ("A", "y", 3, 2, 0.0), ("B", "x", 0, 1, None), ("B", "y", 0, 1, None)]
