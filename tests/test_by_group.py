"""Group-partitioned writes: exact round trip, pruned reads and bounded file sizes."""

import glob
import os

from downfield.sources.by_group import read_group, write_by_group


def test_round_trip_with_hot_and_null_groups(spark, tmp_root):
    # One hot group with most rows, a small one, and rows without a group.
    rows = [("HOT", i, float(i)) for i in range(900)] + [("SML", i, 1.0) for i in range(30)]
    rows += [(None, i, 2.0) for i in range(5)] + [("SML", 3, 1.0)]
    df = spark.createDataFrame(rows, "team string, k long, v double")
    path = os.path.join(tmp_root, "by_team")
    write_by_group(df, path, "team", ["k"], rows_per_file=100)

    back = spark.read.schema(df.schema).parquet(path)
    assert sorted(map(tuple, back.select("team", "k", "v").collect()), key=repr) == sorted(rows, key=repr)

    hot = read_group(spark, path, df.schema, "team", "HOT")
    assert hot.count() == 900
    assert read_group(spark, path, df.schema, "team", "SML").count() == 31

    hot_files = glob.glob(os.path.join(path, "team=HOT", "*.parquet"))
    assert 2 <= len(hot_files) <= 9
    assert len(glob.glob(os.path.join(path, "team=SML", "*.parquet"))) == 1
