"""The feed stream: restart from its checkpoint neither loses nor repeats records."""

import datetime as dt
import os

from downfield.operators.current import latest_per_key
from downfield.schema import PLAY_FEED_COLUMNS, PLAY_FEED_SCHEMA
from downfield.sources.current_table import CurrentPlaysTable
from downfield.streaming.feed import start_feed_upsert


def _rows(play_ids, hours, epa):
    t0 = dt.datetime(2023, 10, 1, 17, 0)
    return [
        ("2023_04_AAA_BBB_1", pid, 2023, "REG", 4, dt.date(2023, 10, 1), "BBB", "AAA", "AAA", "away", "BBB", 1,
         "15:00", 900.0, 1800, 3600, 1, 10.0, 75.0, 0, 0.0, 3, 3, 1, 0, 0, "pass", 4.0, epa, "text",
         t0 + dt.timedelta(hours=hours))
        for pid in play_ids
    ]


def test_restart_picks_up_new_files_only(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    os.makedirs(landing)
    first = spark.createDataFrame(_rows([1, 2, 3], 0, 0.1) + _rows([1], 0, 0.1), PLAY_FEED_SCHEMA)
    first.coalesce(1).write.parquet(os.path.join(tmp_root, "b1"))
    late = spark.createDataFrame(_rows([2], 72, -0.5), PLAY_FEED_SCHEMA)  # a restatement days after the game
    late.coalesce(1).write.parquet(os.path.join(tmp_root, "b2"))

    def land(batch):
        src = os.path.join(tmp_root, batch)
        part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
        os.link(os.path.join(src, part), os.path.join(landing, f"{batch}.feed.parquet"))

    table = CurrentPlaysTable(spark, os.path.join(tmp_root, "current"))
    checkpoint = os.path.join(tmp_root, "checkpoint")
    land("b1")
    start_feed_upsert(spark, os.path.join(landing, "*.feed.parquet"), table, checkpoint).awaitTermination()
    assert table.read().count() == 3
    land("b2")
    start_feed_upsert(spark, os.path.join(landing, "*.feed.parquet"), table, checkpoint).awaitTermination()
    got = sorted(map(tuple, table.read().select(*PLAY_FEED_COLUMNS).collect()))
    want = sorted(map(tuple, latest_per_key(first.unionByName(late)).select(*PLAY_FEED_COLUMNS).collect()))
    assert got == want
    assert {r.play_id: r.epa for r in table.read().collect()}[2] == -0.5


def test_a_feed_may_be_one_file_or_a_folder_of_files(spark, tmp_root):
    feed = spark.createDataFrame(_rows([1, 2, 3], 0, 0.1), PLAY_FEED_SCHEMA)
    folder = os.path.join(tmp_root, "folder", "play_feed.parquet")
    feed.repartition(3).write.parquet(folder)
    feed.coalesce(1).write.parquet(os.path.join(tmp_root, "single"))
    part = next(f for f in os.listdir(os.path.join(tmp_root, "single")) if f.endswith(".parquet"))
    file = os.path.join(tmp_root, "file", "play_feed.parquet")
    os.makedirs(os.path.dirname(file))
    os.link(os.path.join(tmp_root, "single", part), file)
    for path in (folder, file):
        run = os.path.dirname(path)
        table = CurrentPlaysTable(spark, os.path.join(run, "current"))
        start_feed_upsert(spark, path, table, os.path.join(run, "checkpoint")).awaitTermination()
        assert sorted(r.play_id for r in table.read().collect()) == [1, 2, 3]
