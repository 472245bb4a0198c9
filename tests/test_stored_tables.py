"""Stored tables: switching together, reopening, parts, two writers, and the loads built on them."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from downfield.plans.seasons import write_cleaned_seasons
from downfield.schema import LANDED_COLUMNS, LANDED_SCHEMA, PLAY_FEED_COLUMNS, PLAY_FEED_SCHEMA
from downfield.sources.daily_loads import DailyLoads
from downfield.sources.season_store import SeasonStore, ingest_new_seasons
from downfield.sources.stored_tables import StoredTables

SCHEMA = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("n", T.IntegerType())])


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_tables_switch_together_and_keep_other_parts(spark, tmp_root):
    store = StoredTables(spark, tmp_root, {"a": SCHEMA, "b": SCHEMA})
    assert store.read("a").count() == 0
    first = store.switch(store.state(), {"a": store.write("a", spark.createDataFrame([(2020, 1), (2021, 2), (None, 3)], SCHEMA), by="season")})
    part = store.write("a", spark.createDataFrame([(2021, 4)], SCHEMA), by="season")
    other = store.write("b", spark.createDataFrame([(1, 1)], SCHEMA))
    again = StoredTables(spark, tmp_root, {"a": SCHEMA, "b": SCHEMA})
    assert rows(again.read("a")) == [(2020, 1), (2021, 2), (None, 3)] and again.read("b").count() == 0
    store.switch(first, {"a": first.folders["a"] | part, "b": other})
    assert rows(again.read("a")) == [(2020, 1), (2021, 4), (None, 3)] and again.read("b").count() == 1
    assert rows(again.read("a", parts=["2021"])) == [(2021, 4)] and rows(again.read("a", first)) == [(2020, 1), (2021, 2), (None, 3)]
    # Another change came first.
    with pytest.raises(AnalysisException):
        again.switch(first, {})


def landed(spark, *plays):
    """Landed rows of (season, play type)."""
    given = lambda i, season, kind: {"season": season, "play_type": kind, "line_no": i, "source_file": f"play_by_play_{season}.csv"}
    return spark.createDataFrame([tuple(given(i, *p).get(c) for c in LANDED_COLUMNS) for i, p in enumerate(plays)], LANDED_SCHEMA)


def test_a_second_run_skips_finished_seasons(spark, tmp_root):
    parsed = landed(spark, (2020, "run"), (2020, None), (2021, "pass"))
    assert rows(ingest_new_seasons(SeasonStore(spark, tmp_root), parsed.where("season = 2020"), 2020, 2021)) == [(2020, "loaded", 2), (2021, "unavailable", 0)]
    assert rows(ingest_new_seasons(SeasonStore(spark, tmp_root), parsed, 2020, 2022)) == [(2020, "skipped", 0), (2021, "loaded", 1), (2022, "unavailable", 0)]
    assert SeasonStore(spark, tmp_root).read().count() == 3


def test_a_season_that_cleans_to_nothing_loses_its_old_output(spark, tmp_root):
    store = SeasonStore(spark, tmp_root)
    write_cleaned_seasons(landed(spark, (2020, "run"), (2021, "pass"), (2021, "Pass")), store)
    write_cleaned_seasons(landed(spark, (2021, "kickoff")), store)
    assert [(r.season, r.play_type) for r in store.read().collect()] == [(2020, "run")]


def record(game, play, day, hour, epa=0.0):
    given = {"game_id": game, "play_id": play, "season": int(game[:4]), "epa": epa, "ingested_at": dt.datetime(2023, 10, day, hour, tzinfo=dt.timezone.utc)}
    return tuple(given.get(c) for c in PLAY_FEED_COLUMNS)


DAYS = [
    record("2022_x", 1, 1, 0), record("2022_x", 1, 1, 0), record("2022_x", 2, 1, 23), record("2022_x", 2, 1, 5),
    record("2022_x", 1, 2, 3, 1.0), record("2022_x", 1, 2, 4, 2.0), record("2023_y", 1, 2, 4),
    record("2022_x", 2, 9, 4, 3.0), record("2022_x", 2, 9, 4, 3.0),
]
LOG = [(1, 4, 1, 2, 0, 2), (2, 3, 0, 1, 1, 3), (9, 2, 1, 0, 1, 3)]


@pytest.mark.parametrize("stops", [[], ["2023-10-01"], ["2023-10-01", "2023-10-05", "2023-10-05"]])
def test_daily_loads_give_the_same_log_however_they_are_run(spark, tmp_root, stops):
    feed = spark.createDataFrame(DAYS, PLAY_FEED_SCHEMA)
    for stop in [*stops, None, None]:
        DailyLoads(spark, tmp_root).load(feed, until=stop)
    loads = DailyLoads(spark, tmp_root)
    assert rows(loads.log()) == [(dt.date(2023, 10, day), *numbers) for day, *numbers in LOG]
    assert sorted((r.game_id, r.play_id, r.epa) for r in loads.plays().collect()) == [("2022_x", 1, 2.0), ("2022_x", 2, 3.0), ("2023_y", 1, 0.0)]


def test_a_load_that_fails_changes_nothing(spark, tmp_root, monkeypatch):
    feed = spark.createDataFrame(DAYS, PLAY_FEED_SCHEMA)
    DailyLoads(spark, tmp_root).load(feed, until="2023-10-01")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTables, "switch", stop)
        DailyLoads(spark, tmp_root).load(feed)
    assert DailyLoads(spark, tmp_root).plays().count() == 2 and DailyLoads(spark, tmp_root).log().count() == 1
    DailyLoads(spark, tmp_root).load(feed)
    assert [tuple(r)[1:] for r in DailyLoads(spark, tmp_root).log().orderBy("load_date").collect()] == [x[1:] for x in LOG]
