"""Request latency over built feed and request rows, including a restatement after the request."""

import datetime as dt

from downfield.operators import current as cur

UTC = dt.timezone.utc


def t(day, hour=0):
    return dt.datetime(2023, 9, day, hour, tzinfo=UTC)


def test_latency_uses_the_latest_record_and_flags_later_restatements(spark):
    feed = spark.createDataFrame(
        [
            ("g1", 1, t(10), "run"),
            ("g1", 1, t(10), "run"),  # resent copy
            ("g1", 1, t(12), "pass"),  # restated after the request below
            ("g1", 2, t(10), "punt"),
        ],
        "game_id string, play_id long, ingested_at timestamp, play_type string",
    )
    requests = spark.createDataFrame(
        [
            (1, "g1", 1, t(11)),
            (2, "g1", 2, t(10, 6)),
            (3, "g9", 7, t(11)),  # names no known play
            (4, None, 2, t(11)),
        ],
        "request_id long, game_id string, play_id long, requested_at timestamp",
    )
    got = {r["request_id"]: r for r in cur.request_latency(requests, cur.current_plays(feed)).collect()}
    assert len(got) == 4
    assert got[1]["latency_seconds"] == -86400.0 and got[1]["updated_after_request"] is True
    assert got[2]["latency_seconds"] == 6 * 3600.0 and got[2]["updated_after_request"] is False
    for rid in (3, 4):
        assert got[rid]["latest_ingested_at"] is None and got[rid]["latency_seconds"] is None
