"""Star load modes, get-or-create dimensions, cascading delete and backfill from files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from downfield.schema import LANDED_COLUMNS, LANDED_SCHEMA, PLAY_FEED_SCHEMA, REJECTED_LINE_SCHEMA
from downfield.sources.star_store import StarStore, UnknownLoadMode


def _plays(spark):
    rows = []
    t0 = dt.datetime(2021, 9, 12, 18, 0)
    specs = [
        ("2021_01_AAA_BBB_1", 2021, 1, "BBB", "AAA", "AAA", "BBB"),
        ("2021_02_BBB_CCC_1", 2021, 2, "CCC", "BBB", "CCC", "BBB"),
        ("2022_01_AAA_DDD_1", 2022, 1, "DDD", "AAA", None, None),  # a play without offence team
        ("2022_01_AAA_DDD_1", 2022, 1, "DDD", "AAA", "DDD", "AAA"),
    ]
    for i, (gid, season, week, home, away, pos, de) in enumerate(specs):
        rows.append((gid, 10 + i, season, "REG", week, dt.date(season, 9, 12), home, away, pos,
                     "home" if pos == home else ("away" if pos else None), de, 1, "15:00", 900.0, 1800, 3600,
                     1, 10.0, 75.0, 0, 0.0, 3, 3, 1, 0, 0, "pass", 5.0, 0.1, "text", t0))
    return spark.createDataFrame(rows, PLAY_FEED_SCHEMA)


def _franchises(spark):
    return spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Çeta")], "team_abbr string, team_name string")


def _counts(store):
    return {r.table_name: r.rows for r in store.counts().collect()}


def test_modes_and_get_or_create(spark, tmp_root):
    store = StarStore(spark, os.path.join(tmp_root, "star"))
    plays, names = _plays(spark), _franchises(spark)
    store.load(plays, names, "append")
    first_ids = {r.team_abbr: r.id for r in store.read("team").collect()}
    assert _counts(store) == {"season": 2, "team": 4, "game": 3, "play": 3}
    store.load(plays, names, "append")
    assert _counts(store) == {"season": 2, "team": 4, "game": 3, "play": 6}
    assert {r.team_abbr: r.id for r in store.read("team").collect()} == first_ids
    assert store.read("play").select("id").distinct().count() == 6
    with pytest.raises(UnknownLoadMode):
        store.load(plays, names, "Refresh")
    assert _counts(store)["play"] == 6
    store.load(plays, names, "refresh")
    assert _counts(store)["play"] == 3
    names_by_code = {r.team_abbr: r.team_name for r in store.read("team").collect()}
    assert names_by_code == {"AAA": "Alpha", "BBB": "Beta", "CCC": "Çeta", "DDD": "DDD"}
    store.load(plays, names, "clear")
    assert _counts(store) == {"season": 0, "team": 0, "game": 0, "play": 0}
    assert store.read("play").columns[0] == "id"


def test_play_defaults(spark, tmp_root):
    store = StarStore(spark, os.path.join(tmp_root, "star"))
    store.load(_plays(spark), _franchises(spark), "refresh")
    p = store.read("play").filter(F.col("feed_play_id") == 10).first()
    assert p.shotgun is True and p.no_huddle is False and p.quarter == 1 and p.qtr_seconds_remaining is None
    assert p.quarter_half == 1 and p.long_yardage is True and p.season == 2021


def test_a_reader_during_a_delete_sees_the_old_tables(spark, tmp_root):
    store = StarStore(spark, os.path.join(tmp_root, "star"))
    store.load(_plays(spark), _franchises(spark), "refresh")
    switch, seen = store.tables.switch, []

    def look_first(before, folders):
        seen.append(_counts(StarStore(spark, store.root)))
        return switch(before, folders)

    store.tables.switch = look_first
    store.delete_seasons([2021])
    assert seen == [{"season": 2, "team": 4, "game": 3, "play": 3}]
    assert _counts(store) == {"season": 1, "team": 4, "game": 1, "play": 1}


def test_backfill_adds_what_is_missing_once(spark, tmp_root):
    store = StarStore(spark, os.path.join(tmp_root, "star"))
    store.load(_plays(spark), _franchises(spark), "refresh")
    ids = {r.team_abbr: r.id for r in store.read("team").collect()}
    empty = dict.fromkeys(LANDED_COLUMNS)

    def row(line, season, game, play, pos="AAA", epa=0.0, **more):
        return {**empty, "source_file": f"play_by_play_{season}.csv", "line_no": line, "season": season, "game_id": game, "play_id": play, "week": 3,
                "home_team": "BBB", "away_team": "AAA", "posteam": pos, "play_type": "run", "qtr": 2, "epa": epa, **more}

    rows = [
        row(2, 2021, "2021_01_AAA_BBB_1", 10),  # stored already
        row(3, 2021, "2021_03_AAA_BBB_1", 7, quarter_seconds_remaining=5.0),
        row(4, 2021, "2021_03_AAA_BBB_1", 7, quarter_seconds_remaining=9.0),  # the same play again
        row(5, 2021, "2021_03_AAA_BBB_1", 8, pos=None),
        row(2, 2023, "2023_03_AAA_BBB_1", 1, pos="EEE"),
        row(3, 2023, None, 2),
    ]
    landed = spark.createDataFrame([tuple(r[c] for c in LANDED_COLUMNS) for r in rows], LANDED_SCHEMA)
    lines = spark.createDataFrame([("play_by_play_2021.csv", 9, '"', "unterminated quote")], REJECTED_LINE_SCHEMA)
    report = store.backfill(landed, lines, _franchises(spark))
    assert sorted(map(tuple, report.collect())) == [(2021, 4, 1, 2, 1, 3), (2023, 2, 1, 0, 1, 1)]
    added = {r.feed_game_id: r for r in store.read("play").where("feed_game_id in ('2021_03_AAA_BBB_1', '2023_03_AAA_BBB_1')").collect()}
    assert added["2021_03_AAA_BBB_1"].quarter_seconds_remaining == 5.0 and added["2021_03_AAA_BBB_1"].time == "unknown"
    after = {r.team_abbr: r.id for r in store.read("team").collect()}
    assert {k: after[k] for k in ids} == ids and set(after) - set(ids) == {"EEE"}
    assert store.read("incomplete_play").count() == 2 and store.read("rejected_line").count() == 1
    again = store.backfill(landed, lines, _franchises(spark))
    assert sorted(map(tuple, again.collect())) == [(2021, 4, 1, 3, 0, 3), (2023, 2, 1, 1, 0, 1)]
    assert store.read("incomplete_play").count() == 2


def test_delete_cascade_keeps_teams(spark, tmp_root):
    store = StarStore(spark, os.path.join(tmp_root, "star"))
    store.load(_plays(spark), _franchises(spark), "refresh")
    store.delete_seasons([2021])
    assert _counts(store) == {"season": 1, "team": 4, "game": 1, "play": 1}
