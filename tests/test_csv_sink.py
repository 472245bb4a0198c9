"""The combined table's CSV output reads back to the same rows."""

import os

from downfield.plans.seasons import write_combined_csv


def test_combined_csv_round_trip(spark, tmp_root):
    # Made-up play descriptions with quotes, commas and missing values.
    rows = [
        (2021, "pass", 'J.Doe pass short left to "R.Roe", 7 yds', 7.0),
        (2022, "run", "A.Back up the middle, tackled", None),
        (2023, None, None, -1.5),
        (2024, "punt", 'punts 45 yards, "fair catch"', 0.0),
    ]
    schema = "season int, play_type string, desc string, epa double"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tmp_root, "combined_csv")
    write_combined_csv(df, path)
    back = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "NA")
        .schema(schema)
        .csv(path)
    )
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    first = next(f for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    with open(os.path.join(path, first)) as fh:
        assert fh.readline().strip() == "season,play_type,desc,epa"
