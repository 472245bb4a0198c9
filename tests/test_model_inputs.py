"""Vocabularies, the exact hold-out split, folds, class weights and scaling."""

import math

from pyspark.sql import functions as F

from downfield.operators import encoding, ranking


def test_holdout_sizes_are_exact_and_ignore_partitioning(spark):
    rows = [("A", f"g{i}", i) for i in range(10)] + [("B", f"g{i}", i) for i in range(11)]
    df = spark.createDataFrame(rows, "posteam string, game_id string, play_id long")
    a = ranking.holdout(df, ["posteam"], ["game_id", "play_id"]).drop("_h")
    b = ranking.holdout(df.repartition(7), ["posteam"], ["game_id", "play_id"]).drop("_h")
    tests = {t: n for t, n in a.filter("split = 'test'").groupBy("posteam").count().collect()}
    assert tests == {"A": 2, "B": 3}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_exact_ceil_has_no_float_error(spark):
    df = spark.createDataFrame([(15,)], "n long")
    assert df.select(ranking.test_rows_for("n", 0.2)).first()[0] == 3


def test_hash_rank_matches_a_plain_sort(spark):
    rows = [("T", f"g{i % 7}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "posteam string, game_id string, play_id long")
    from downfield.functions.hashing import key_hash

    h = df.withColumn("_h", key_hash(42, "game_id", "play_id"))
    ranked = ranking.hash_rank(h, ["posteam"], "_h", ["game_id", "play_id"], bucket_bits=3)
    got = [(r.game_id, r.play_id) for r in ranked.orderBy("_rank").collect()]
    want = [(r.game_id, r.play_id) for r in h.orderBy("_h", "game_id", "play_id").collect()]
    assert got == want


def test_folds_are_balanced_per_class(spark):
    rows = [("T", "g", i, "pass" if i % 3 else "run") for i in range(31)]
    df = spark.createDataFrame(rows, "posteam string, game_id string, play_id long, label string")
    f = ranking.stratified_folds(df, ["posteam"], "label", ["game_id", "play_id"])
    counts = {(r.label, r.fold): r["count"] for r in f.groupBy("label", "fold").count().collect()}
    for label in ("pass", "run"):
        assert abs(counts[(label, 0)] - counts[(label, 1)]) <= 1


def test_balanced_weights(spark):
    rows = [("T", "pass")] * 6 + [("T", "run")] * 3 + [("T", "punt")]
    w = {r.label: r.weight for r in encoding.balanced_weights(spark.createDataFrame(rows, "posteam string, label string")).collect()}
    assert math.isclose(w["pass"], 10 / 18) and math.isclose(w["run"], 10 / 9) and math.isclose(w["punt"], 10 / 3)


def test_vocabulary_drops_first_level_and_unseen_gives_zero(spark):
    train = spark.createDataFrame(
        [("T", "home", d) for d in ("BUF", "KC", "SF")], "posteam string, posteam_type string, defteam string"
    )
    layout = encoding.indicator_layout(encoding.vocabulary(train))
    names = encoding.feature_names(layout, numeric=()).first().feature_names
    assert names == ["defteam_KC", "defteam_SF"]
    score = spark.createDataFrame(
        [(1, "T", "home", "KC"), (2, "T", "home", "BUF"), (3, "T", "away", "ARI"), (4, "T", None, None)],
        "play_id long, posteam string, posteam_type string, defteam string",
    )
    m = encoding.design_matrix(score, layout, numeric=(), keep=("play_id",), label=None)
    got = {r.play_id: r.features for r in m.collect()}
    assert got == {1: [1.0, 0.0], 2: [0.0, 0.0], 3: [0.0, 0.0], 4: [0.0, 0.0]}


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([("T", [1.0, 5.0]), ("T", [2.0, 5.0]), ("T", [3.0, 5.0]), ("T", [None, 5.0])],
                               "posteam string, features array<double>")
    out = encoding.standardize(df, encoding.column_stats(df, 2))
    got = sorted((r.scaled[0] if r.scaled[0] is not None else 99, r.scaled[1]) for r in out.collect())
    assert [round(a, 6) for a, _ in got] == [-1.224745, 0.0, 1.224745, 99]
    assert all(b == 0.0 for _, b in got)
    assert out.filter(F.size("scaled") != 2).count() == 0


def test_ordered_rank_equals_row_number(spark):
    from pyspark.sql import Window

    # A hot group, a small group, a null group, null and tied sort values, two prefixes.
    rows = [(1, "a", i * 7 % 1000) for i in range(600)] + [(1, "b", i) for i in range(50)]
    rows += [(2, "a", 5), (2, "a", None), (2, None, 3), (None, "c", 1), (None, "c", 9), (3, "z", 4), (3, "z", 4)]
    df = spark.createDataFrame(rows, "g int, p string, v long").withColumn("k", F.monotonically_increasing_id())
    got = ranking.ordered_rank(df, ["g"], ["p", "v"], "v", buckets=8)
    w = Window.partitionBy("g").orderBy(F.col("p").asc_nulls_first(), F.col("v").asc_nulls_first())
    want = df.withColumn("_want", F.row_number().over(w))
    # Ranks form 1..n per group, and follow the order (ties may swap).
    per_group = got.groupBy("g").agg(F.count("*").alias("n"), F.min("_rank").alias("lo"), F.max("_rank").alias("hi"))
    assert per_group.filter("lo != 1 or hi != n").count() == 0
    assert got.groupBy("g", "_rank").count().filter("count > 1").count() == 0
    joined = got.join(want, ["k"]).select("_rank", "_want", got["p"], got["v"])
    keyed = {}
    for r in joined.collect():
        keyed.setdefault((r["p"], r["v"]), set()).add(r["_rank"])
    wanted = {}
    for r in joined.collect():
        wanted.setdefault((r["p"], r["v"]), set()).add(r["_want"])
    assert keyed == wanted


def test_ordered_rank_of_small_and_large_groups(spark):
    # One group is small enough for a single task, the others are cut into slices.
    values = [(g, p, v) for g, n in (("a", 40), ("b", 5), (None, 30)) for p in (None, "x") for v in range(n)]
    df = spark.createDataFrame(values, "g string, p string, v int").repartition(3)
    got = ranking.ordered_rank(df, ["g"], ["p", "v"], "v", buckets=8, rows_per_task=20)
    want = {(g, p, v): (n if p else 0) + v + 1 for g, n in (("a", 40), ("b", 5), (None, 30)) for p in (None, "x") for v in range(n)}
    assert {(r.g, r.p, r.v): r._rank for r in got.collect()} == want and got.count() == len(want)
