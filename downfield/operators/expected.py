"""What a play could be expected to bring, by league-wide forests.

Levels of the categorical features, medians for missing values and the forests
themselves are learned from training plays alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.config import CATEGORICAL_FEATURES, PLAY_KEY, SEED
from downfield.functions.flags import is_pass, with_situation_flags
from downfield.operators import encoding, ranking
from downfield.workspace import with_known_size

# With cacheNodeIds a pass over the rows doesn't lead each of them through every tree from the root again.
FOREST = {"numTrees": 50, "maxDepth": 8, "minInstancesPerNode": 10, "seed": SEED, "cacheNodeIds": True}
# Every play is predicted by the forest of the other games' part.
GAME_PARTS = 2
TARGETS = ("yards_gained", "epa")
# Forests of this many seasons are trained side by side.
SEASONS_AT_ONCE = 4


def encoded(plays: DataFrame, is_train: Column, keep: tuple[str, ...], cats: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """Write the plays' `features` without gaps, with `is_train` and the columns `keep`, and read them back."""
    plays = with_situation_flags(plays).withColumns({"_all": F.lit(0), "is_train": is_train})
    layout = encoding.indicator_layout(encoding.vocabulary(plays.where("is_train"), cats, "_all"), cats, "_all")
    rows = encoding.design_matrix(plays, layout, cats=cats, by="_all", keep=(*PLAY_KEY, *keep, "is_train"), label=None)
    rows = with_known_size(rows, "design")
    medians = rows.where("is_train").agg(F.array(*(encoding.medians_for_gaps(rows) or [F.lit(None).cast("double")]))).first()[0]
    fill = F.array(*(F.lit(float(x or 0)) for x in medians))
    return rows.withColumn("features", F.transform("features", lambda x, i: F.coalesce(x, F.get(fill, i)))).drop("_all")


def pass_chances(plays: DataFrame, folder: str, forest: dict = FOREST) -> DataFrame:
    """Write every play's chance of being a pass, judged from its situation by a forest that saw no play of its game.

    `plays` are passes and runs. With a single game nothing can be learned, and
    the chance is null.
    """
    games = plays.select("game_id").distinct().withColumn("_all", F.lit(0))
    parts = ranking.stratified_folds(games, [], "_all", ["game_id"], GAME_PARTS).select("game_id", F.col("fold").alias("part"))
    plays = with_known_size(plays.join(with_known_size(parts, "game-parts"), "game_id"), "parted-plays")
    plays = plays.withColumn("outcome", is_pass().cast("double"))
    for part in range(GAME_PARTS):
        rows = encoded(plays, F.col("part") != part, ("season", "posteam", "outcome"), ("posteam_type",))
        rows = rows.withColumn("features", array_to_vector("features"))
        train, rest = rows.where("is_train"), rows.where("not is_train")
        if train.isEmpty():
            found = rest.withColumn("chance", F.lit(None).cast("double"))
        else:
            found = RandomForestRegressor(labelCol="outcome", predictionCol="chance", **forest).fit(train).transform(rest)
        found.select(*PLAY_KEY, "season", "posteam", "outcome", "chance").write.parquet(f"{folder}/part={part}")
    return plays.sparkSession.read.parquet(folder)


def over_expected(chances: DataFrame) -> DataFrame:
    """Per season and team: its share of passes, the expected one, and by how much the first is higher."""
    rates = chances.groupBy("season", "posteam").agg(F.count("*").alias("plays"), F.avg("outcome").alias("pass_rate"), F.avg("chance").alias("expected_rate"))
    return rates.withColumn("over_expected", F.col("pass_rate") - F.col("expected_rate"))


def call_values(plays: DataFrame, folder: str, forest: dict = FOREST) -> DataFrame:
    """Learn what passes and runs bring, try it on the latest season, and return the error per target.

    `plays` are passes and runs. Below `folder`, `models/<target>` holds the
    forests, and `values` what either call would bring in each play of the
    latest season. Plays without a target's value don't count for it. A target
    that lacks training or test plays has null errors.
    """
    plays = with_known_size(plays, "calls")
    latest = plays.agg(F.max("season")).first()[0]
    rows = encoded(plays, F.col("season") < F.lit(latest), ("play_type", *TARGETS))
    with_call = lambda call: array_to_vector(F.concat(F.array(call), F.col("features")))
    train = rows.where("is_train").withColumn("_as_called", with_call(is_pass().cast("double")))
    values = rows.where("not is_train").withColumns({"_pass": with_call(F.lit(1.0)), "_run": with_call(F.lit(0.0))})
    known = train.agg(*(f(t).alias(f"{name}_{t}") for t in TARGETS for name, f in (("n", F.count), ("mean", F.avg)))).first()
    for target in TARGETS:
        if known[f"n_{target}"]:
            learner = RandomForestRegressor(labelCol="_target", featuresCol="_as_called", **forest)
            model = learner.fit(train.where(F.col(target).isNotNull()).withColumn("_target", F.col(target).cast("double")))
            model.save(f"{folder}/models/{target}")
            for call in ("pass", "run"):
                values = model.setFeaturesCol(f"_{call}").setPredictionCol(f"{target}_{call}").transform(values)
        else:
            values = values.withColumns({f"{target}_{call}": F.lit(None).cast("double") for call in ("pass", "run")})
    calls = [f"{target}_{call}" for target in TARGETS for call in ("pass", "run")]
    values.select(*PLAY_KEY, "play_type", *TARGETS, *calls).write.parquet(f"{folder}/values")

    def errors(target: str) -> Column:
        root = lambda guess: F.sqrt(F.avg((F.col(target) - guess) ** 2))
        called = F.when(is_pass() == 1, F.col(f"{target}_pass")).otherwise(F.col(f"{target}_run"))
        mean = F.lit(known[f"mean_{target}"]).cast("double")
        n_train = F.lit(known[f"n_{target}"]).cast("bigint")
        return F.struct(F.lit(target).alias("target"), n_train.alias("n_train"), F.count(target).alias("n_test"), root(mean).alias("baseline_rmse"), root(called).alias("rmse"))

    stored = plays.sparkSession.read.parquet(f"{folder}/values")
    return stored.agg(F.array(*map(errors, TARGETS)).alias("found")).select(F.inline("found"))


def season_backtest(plays: DataFrame, folder: str, forest: dict = FOREST) -> DataFrame:
    """Per season after the first: how well a forest trained on the seasons before it predicts its play types.

    `baseline_accuracy` is that of always naming the most frequent type of
    those earlier seasons. `folder`/teams gets the accuracy per season and team.
    """
    plays = with_known_size(plays, "all-plays")
    counts = plays.groupBy("season", "play_type").count().collect()

    def test(season: int) -> None:
        earlier: dict[str, int] = {}
        for row in counts:
            if row["season"] < season:
                earlier[row["play_type"]] = earlier.get(row["play_type"], 0) + row["count"]
        types = sorted(earlier)
        usual = max(types, key=earlier.get)
        rows = encoded(plays.where(F.col("season") <= season), F.col("season") < season, ("posteam", "play_type"))
        names = F.array(*map(F.lit, types))
        # With the number of types known, a forest also fits where there is only one.
        kind = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(types))}}
        rows = rows.withColumn("features", array_to_vector("features")).withColumn("_type", (F.array_position(names, F.col("play_type")) - 1).cast("double"))
        train = rows.where("is_train").withMetadata("_type", kind)
        model = RandomForestClassifier(labelCol="_type", **forest).fit(train)
        found = model.transform(rows.where("not is_train")).withColumn("predicted", F.get(names, F.col("prediction").cast("int")))
        found = found.withColumns({"usual": F.lit(usual), "n_train": F.lit(sum(earlier.values())).cast("bigint")})
        found.select(*PLAY_KEY, "posteam", "play_type", "predicted", "usual", "n_train").write.parquet(f"{folder}/plays/season={season}")

    seasons = sorted({row["season"] for row in counts})[1:]
    with ThreadPoolExecutor(SEASONS_AT_ONCE) as pool:
        list(pool.map(test, seasons))
    schema = "game_id string, play_id bigint, posteam string, play_type string, predicted string, usual string, n_train bigint, season int"
    spark = plays.sparkSession
    tested = spark.read.schema(schema).parquet(f"{folder}/plays") if seasons else spark.createDataFrame([], schema)
    right = lambda guess: F.avg((F.col("play_type") == F.col(guess)).cast("double"))
    tested.groupBy("season", "posteam").agg(F.count("*").alias("n_test"), right("predicted").alias("accuracy")).write.parquet(f"{folder}/teams")
    return tested.groupBy("season").agg(F.first("n_train").alias("n_train"), F.count("*").alias("n_test"), right("predicted").alias("accuracy"), right("usual").alias("baseline_accuracy"))
