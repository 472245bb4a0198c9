"""Accuracy, confusion and the class report on a known matrix."""

import math

# Made-up counts: actual class first, then the predicted class.
MATRIX = {
    ("field_goal", "field_goal"): 3, ("field_goal", "run"): 1,
    ("pass", "pass"): 10,
    ("punt", "punt"): 4, ("punt", "run"): 1,
    ("run", "field_goal"): 1, ("run", "pass"): 2, ("run", "run"): 8,
}
LABELS = ["field_goal", "pass", "punt", "run"]


def _scored(spark):
    rows = []
    for (a, p), n in MATRIX.items():
        rows += [("T", a, p)] * n
    return spark.createDataFrame(rows, "posteam string, actual string, predicted string")


def test_tendency_trend_per_season_and_change(spark):
    from downfield.operators import stats

    rows = [
        ("AAA", 2020, "pass", 2.0), ("AAA", 2020, "run", 8.0),
        ("AAA", 2022, "pass", 1.0), ("AAA", 2022, "pass", None), ("AAA", 2022, "punt", 12.0), ("AAA", 2022, "run", 3.0),
        ("BBB", 2021, "run", 5.0),
        (None, 2021, "pass", 1.0),  # no team: left out
    ]
    df = spark.createDataFrame(rows, "posteam string, season int, play_type string, ydstogo double")
    got = {(r["posteam"], r["season"]): r for r in stats.tendency_trend(df).collect()}
    assert set(got) == {("AAA", 2020), ("AAA", 2022), ("BBB", 2021)}
    assert got[("AAA", 2020)]["plays"] == 2 and got[("AAA", 2020)]["pass_rate"] == 0.5
    assert got[("AAA", 2020)]["pass_rate_change"] is None
    # The change is from the team's previous season present, 2020, across the missing 2021.
    assert got[("AAA", 2022)]["pass_rate"] == 0.5 and got[("AAA", 2022)]["pass_rate_change"] == 0.0
    # A missing distance to go is not short yardage.
    assert got[("AAA", 2022)]["short_yardage_rate"] == 0.5
    assert got[("BBB", 2021)]["pass_rate"] == 0.0 and got[("BBB", 2021)]["pass_rate_change"] is None
