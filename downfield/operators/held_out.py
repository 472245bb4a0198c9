"""Forests per team that predict only plays they were not trained on."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.config import MODELLED_PLAY_TYPES, PLAY_KEY, SEED, TEST_FRACTION
from downfield.functions.flags import with_situation_flags
from downfield.operators import encoding, ranking
from downfield.operators.situations import SITUATION, distance
from downfield.workspace import with_known_size

FOREST = {"numTrees": 20, "maxDepth": 6, "minInstancesPerNode": 3, "seed": SEED}
PARTS = 2
FITS_AT_ONCE = 12
HISTORY = ("game_plays", "game_pass_share", "past_plays", "past_pass_share")


def team_features(plays: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each team's plays with `features` and `label`, encoded by the team's own levels."""
    layout = encoding.indicator_layout(encoding.vocabulary(plays))
    return encoding.design_matrix(with_situation_flags(plays), layout, keep=(*PLAY_KEY, *keep))


def predictions(rows: DataFrame, folder: str, forest: dict = FOREST) -> DataFrame:
    """Train one forest per team and `variant` on the rows with `is_train`, and give the other rows its `predicted` type.

    Rows have `posteam`, `variant`, `features` and `label`. Missing features
    take the medians of the forest's training rows. Where there are no training
    rows, `predicted` is null. Only one row per forest reaches the driver.
    """
    spark = rows.sparkSession
    rows = with_known_size(rows, "team-features")
    medians = F.array(*encoding.medians_for_gaps(rows)).cast("array<double>")
    units = rows.groupBy("posteam", "variant").agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_rest"))
    learned = rows.where("is_train").groupBy("posteam", "variant").agg(medians.alias("_medians"))
    units = units.join(learned, ["posteam", "variant"], "left").withColumn("unit", F.row_number().over(Window.orderBy("posteam", "variant")))
    units = with_known_size(units, "forests")
    filled = F.transform("features", lambda x, i: F.coalesce(x, F.get("_medians", i), F.lit(0.0)))
    types = F.array(*map(F.lit, MODELLED_PLAY_TYPES))
    ready = rows.join(units.select("posteam", "variant", "unit", "_medians"), ["posteam", "variant"]).withColumn("features", filled).drop("_medians")
    ready.write.partitionBy("unit").parquet(f"{folder}/rows")
    kept = [c for c in rows.columns if c not in ("features", "is_train")]

    def predict(unit: int, n_train: int) -> None:
        own = spark.read.schema(ready.schema).parquet(f"{folder}/rows").where(F.col("unit") == unit)
        own = own.withColumn("features", array_to_vector("features")).withColumn("_type", (F.array_position(types, F.col("label")) - 1).cast("double"))
        rest = own.where("not is_train")
        if n_train:
            train = own.where("is_train").withMetadata("_type", {"ml_attr": {"type": "nominal", "num_vals": len(MODELLED_PLAY_TYPES)}})
            rest = RandomForestClassifier(labelCol="_type", **forest).fit(train).transform(rest)
            rest = rest.withColumn("predicted", F.get(types, F.col("prediction").cast("int")))
        else:
            rest = rest.withColumn("predicted", F.lit(None).cast("string"))
        rest.select(*kept, "predicted").write.parquet(f"{folder}/predicted/unit={unit}")

    found = [(r["unit"], r["n_train"]) for r in units.where("n_rest > 0").select("unit", "n_train").collect()]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        list(pool.map(lambda x: predict(*x), found))
    result = rows.select(kept).withColumn("predicted", F.lit(None).cast("string"))
    return spark.read.schema(result.schema).parquet(f"{folder}/predicted") if found else result


def all_plays_predicted(plays: DataFrame, folder: str, forest: dict = FOREST) -> DataFrame:
    """Predict every play by a forest of its team that was trained on the other half of the team's plays."""
    plays = with_known_size(plays, "team-plays")
    rows = team_features(plays, ("down", "ydstogo", "yardline_100"))
    parted = with_known_size(ranking.stratified_folds(rows, [], "posteam", list(PLAY_KEY), PARTS), "parted")
    each = parted.withColumn("variant", F.explode(F.array(*map(F.lit, range(PARTS)))))
    return predictions(each.withColumn("is_train", F.col("fold") != F.col("variant")), folder, forest)


def is_confused():
    """A run taken for a pass or the other way round."""
    calls = ("pass", "run")
    return F.coalesce(F.col("label").isin(*calls) & F.col("predicted").isin(*calls) & (F.col("label") != F.col("predicted")), F.lit(False))


def confused_situations(predicted: DataFrame) -> DataFrame:
    """Per team and situation: passes and runs, and how many of each were taken for the other.

    Unknown downs count as 0, unknown distances as 'unknown' and unknown places as outside the red zone.
    """
    here = (F.coalesce("down", F.lit(0)).cast("int"), F.coalesce(distance(), F.lit("unknown")), F.coalesce(F.col("yardline_100") <= 20, F.lit(False)))
    calls = predicted.where(F.col("label").isin("pass", "run")).withColumn("_confused", is_confused())
    is_type = lambda kind: F.col("label") == kind
    counts = calls.groupBy("posteam", *(c.alias(name) for c, name in zip(here, SITUATION, strict=True))).agg(
        F.count_if(is_type("pass")).alias("passes"),
        F.count_if(is_type("run")).alias("runs"),
        F.count_if(is_type("pass") & F.col("_confused")).alias("passes_as_run"),
        F.count_if(is_type("run") & F.col("_confused")).alias("runs_as_pass"),
    )
    return counts.withColumn("confused_share", (F.col("passes_as_run") + F.col("runs_as_pass")) / (F.col("passes") + F.col("runs")))


def history_gain(plays: DataFrame, history: DataFrame, folder: str, forest: dict = FOREST) -> DataFrame:
    """Per team, the accuracy of a forest that knows the situation only and of one that also knows the team's earlier calls.

    `history` has the earlier calls per play. Both forests have the same
    settings, training rows and test rows.
    """
    rows = ranking.holdout(with_known_size(team_features(plays), "situations"), ["posteam"], list(PLAY_KEY), TEST_FRACTION, SEED).drop("_h")
    earlier = F.array(*(F.col(c).cast("double") for c in HISTORY), *(F.coalesce(F.col("previous_type") == t, F.lit(False)).cast("double") for t in MODELLED_PLAY_TYPES))
    rows = rows.join(history.select(*PLAY_KEY, earlier.alias("_earlier")), list(PLAY_KEY), "left").withColumn("is_train", F.col("split") == "train")
    variants = F.explode(F.create_map(F.lit("plain"), F.col("features"), F.lit("history"), F.concat("features", "_earlier"))).alias("variant", "features")
    rows = with_known_size(rows.select(*PLAY_KEY, "posteam", "label", "is_train", variants), "histories")
    right = lambda variant: F.avg(F.when(F.col("variant") == variant, (F.col("label") == F.col("predicted")).cast("double"))).alias(f"accuracy_{variant}")
    accuracy = predictions(rows, folder, forest).groupBy("posteam").agg(right("plain"), right("history"))
    sizes = rows.where("variant = 'plain'").groupBy("posteam").agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"))
    return sizes.join(accuracy, "posteam", "left").withColumn("gain", F.col("accuracy_history") - F.col("accuracy_plain"))
