"""Searches for games: every match is found, and the many matches are not shuffled once they are found."""

import pytest

from downfield.plans.browse import game_search, search_games


@pytest.fixture
def without_broadcasts(spark):
    # As if all tables were too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_matches_of_made_up_searches(spark, without_broadcasts):
    games = [(2020, 1, "AAA", "BBB", "Week 1: Émile vs Owls"), (2020, 2, "BBB", "AAA", "Week 2: Owls vs Émile"), (2021, 1, "AAA", "CCC", "Week 1: Émile vs 100%")]
    table = spark.createDataFrame([(i, *g) for i, g in enumerate(games)], "id long, season int, week int, home_team string, away_team string, label string")
    asked = [(None, "éMILE VS"), (2020, ""), (2021, None), (None, "%"), (2020, "_"), (None, None), (2019, "")]
    searches = spark.createDataFrame(list(enumerate(asked)), "search_id long, asked struct<season:int,query_text:string>").select("search_id", "asked.*")
    found = sorted(map(tuple, search_games(table, searches, [2020, 2021]).collect()))
    matches = lambda season, text, g: season in (None, g[0]) and (text or "").lower() in g[4].lower()
    assert found == sorted((i, *g[:4]) for i, (season, text) in enumerate(asked) for g in games if matches(season, text, g))


def test_matches_are_not_shuffled(spark, small_dir, without_broadcasts, capsys):
    found = game_search(spark, small_dir)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    # The plan's first join makes the matches, so no exchange stands above it.
    top = plan[: plan.index("Join")]
    assert "Union" in top and "Exchange" not in top
