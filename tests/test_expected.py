"""Forests that predict plays they have not seen, on built plays whose outcome follows from one feature."""

import datetime as dt

import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from downfield.operators import drives, encoding, expected, held_out
from downfield.schema import PLAY_FEED_COLUMNS, PLAY_FEED_SCHEMA

SMALL = {"numTrees": 5, "maxDepth": 3, "seed": 1, "featureSubsetStrategy": "all"}


@pytest.fixture
def plays(spark):
    def make(rows):
        base = {"season": 2023, "posteam": "AAA", "qtr": 1, "play_type": "pass", "game_date": dt.date(2023, 10, 1)}
        return spark.createDataFrame([tuple({**base, "play_id": i, **r}.get(c) for c in PLAY_FEED_COLUMNS) for i, r in enumerate(rows)], PLAY_FEED_SCHEMA)

    return make


def call(i, **values):
    """Third downs are passes and first downs are runs."""
    return {"down": 3 if i % 2 else 1, "play_type": "pass" if i % 2 else "run", **values}


def test_passes_over_expected(plays, tmp_root):
    # Team BBB passes on every down, in few plays, so the league's habit barely shows it.
    rows = [call(i, game_id=f"g{i % 10}") for i in range(400)] + [{"posteam": "BBB", "down": 1, "game_id": f"g{i % 10}"} for i in range(10)]
    found = {r["posteam"]: r for r in expected.over_expected(expected.pass_chances(plays(rows), f"{tmp_root}/a", SMALL)).collect()}
    assert found["AAA"]["plays"] == 400 and found["AAA"]["pass_rate"] == 0.5 and abs(found["AAA"]["over_expected"]) < 0.05
    assert found["BBB"]["pass_rate"] == 1 and found["BBB"]["over_expected"] > 0.85


def test_a_game_tells_nothing_about_itself(plays, tmp_root):
    # In one game all calls are runs, in the other all are passes: each is judged by the other.
    rows = [{"game_id": "g1", "play_type": "run"}] * 20 + [{"game_id": "g2", "play_type": "pass"}] * 20
    found = expected.pass_chances(plays(rows), f"{tmp_root}/a", SMALL)
    assert {(r["game_id"], r["chance"]) for r in found.collect()} == {("g1", 1.0), ("g2", 0.0)}
    alone = expected.over_expected(expected.pass_chances(plays(rows[:20]), f"{tmp_root}/b", SMALL)).first()
    assert (alone["plays"], alone["pass_rate"], alone["expected_rate"], alone["over_expected"]) == (20, 0.0, None, None)
    assert expected.pass_chances(plays([]), f"{tmp_root}/c", SMALL).count() == 0


def test_values_of_calls(spark, plays, tmp_root):
    rows = [call(i, game_id="g", season=2022 + (i >= 60), yards_gained=9.0 if i % 2 else 3.0) for i in range(80)] + [call(1, game_id="g", season=2023)]
    found = {r["target"]: r for r in expected.call_values(plays(rows), tmp_root, {**SMALL, "bootstrap": False}).collect()}
    yards, epa = found["yards_gained"], found["epa"]
    # The mean of the training plays is 6, so always guessing it is 3 yards off.
    assert (yards["n_train"], yards["n_test"], yards["baseline_rmse"]) == (60, 20, 3.0) and yards["rmse"] < 0.01
    assert (epa["n_train"], epa["n_test"], epa["baseline_rmse"], epa["rmse"]) == (0, 0, None, None)
    assert spark.read.parquet(f"{tmp_root}/values").count() == 21


def test_seasons_are_predicted_from_earlier_ones(spark, plays, tmp_root):
    rows = [call(i, game_id="g", season=2020) for i in range(41)] + [call(i, game_id="g", season=2021, posteam=None) for i in range(10)]
    # In the last season habits turn round.
    rows += [{"game_id": "g", "season": 2022, "down": 3, "play_type": "run"}] * 4
    found = {r["season"]: tuple(r)[1:] for r in expected.season_backtest(plays(rows), tmp_root, SMALL).collect()}
    assert found == {2021: (41, 10, 1.0, 0.5), 2022: (51, 4, 0.0, 1.0)}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_root}/teams").collect()} == {(2021, None, 10, 1.0), (2022, "AAA", 4, 0.0)}


def test_one_season_gives_no_forecast(plays, tmp_root):
    assert expected.season_backtest(plays([call(i, game_id="g") for i in range(4)]), tmp_root, SMALL).count() == 0


def test_confused_situations(plays, tmp_root):
    # One run in 21 third downs looks like a pass; a team's only play cannot be predicted.
    rows = [call(i, game_id="g", ydstogo=2.0, yardline_100=50.0) for i in range(40)] + [{"game_id": "g", "down": 3, "ydstogo": 2.0, "yardline_100": 50.0, "play_type": "run"}]
    rows += [{"game_id": "g", "posteam": "aaa"}, {"game_id": "g", "posteam": "CCC", "play_type": "punt"}]
    predicted = held_out.all_plays_predicted(plays(rows), tmp_root, SMALL)
    assert predicted.count() == len(rows) and predicted.where("predicted is null").count() == 2
    found = {tuple(r) for r in held_out.confused_situations(predicted).collect()}
    assert found == {("AAA", 1, "short", False, 0, 20, 0, 0, 0.0), ("AAA", 3, "short", False, 20, 1, 0, 1, 1 / 21), ("aaa", 0, "unknown", False, 1, 0, 0, 0, 0.0)}


def test_earlier_calls_help_where_they_decide(plays, tmp_root):
    # The team passes and runs by turns, whatever the situation.
    rows = [{"game_id": "g", "play_type": "pass" if i % 2 else "run"} for i in range(200)] + [{"game_id": "g", "posteam": "BBB"}]
    table = plays(rows)
    found = {r["posteam"]: r for r in held_out.history_gain(table, drives.calling_history(table), tmp_root, SMALL).collect()}
    assert (found["AAA"]["n_train"], found["AAA"]["n_test"]) == (160, 40)
    assert found["AAA"]["accuracy_history"] > 0.95 and found["AAA"]["accuracy_plain"] < 0.7
    assert tuple(found["BBB"]) == ("BBB", 0, 1, None, None, None)


def test_no_plays(plays, tmp_root):
    assert held_out.all_plays_predicted(plays([]), f"{tmp_root}/a", SMALL).count() == 0
    errors = expected.call_values(plays([]), f"{tmp_root}/b", SMALL).select("n_train", "n_test", F.col("rmse"))
    assert [tuple(r) for r in errors.collect()] == [(0, 0, None)] * 2


def test_medians_are_learned_only_where_values_lack(spark):
    rows = spark.createDataFrame([([1.0, 5.0, None],), ([3.0, None, None],), ([9.0, 7.0],)], "features array<double>")
    assert rows.agg(F.array(*encoding.medians_for_gaps(rows))).first()[0] == [None, 5.0, None]
    assert encoding.medians_for_gaps(rows.limit(0)) == []


def test_forests_keep_the_nodes_that_plays_have_reached(plays, tmp_root):
    rows = [call(i, game_id="g", season=2022 + (i >= 30), yards_gained=float(i % 5)) for i in range(40)]
    expected.call_values(plays(rows), tmp_root, {**expected.FOREST, "numTrees": 2, "maxDepth": 2})
    # Otherwise every pass over the plays leads them through all trees again.
    assert RandomForestRegressionModel.load(f"{tmp_root}/models/yards_gained").getCacheNodeIds()
