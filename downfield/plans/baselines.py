"""The league-wide forest and the pass-or-run logistic baseline."""

from __future__ import annotations

import math
import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.config import LOGISTIC_CATEGORICAL_FEATURES, LOGISTIC_NUMERIC_FEATURES, PLAY_KEY, SEED, TEST_FRACTION
from downfield.functions.flags import is_pass, with_situation_flags
from downfield.operators import encoding, ranking
from downfield.operators.search import LEAGUE_SEARCH
from downfield.plans.features import combined_plays
from downfield.plans.training import column_medians, impute, team_models
from downfield.workspace import new_run_dir

LOGISTIC_MAX_ITER = 5000
# Training rows per partition of the cached logistic input: each optimizer
# iteration is one pass, so small inputs stay in one task and large ones spread.
LOGISTIC_ROWS_PER_PARTITION = 500_000


def league_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unweighted forest over all teams' plays, tuned on 5 folds; its test accuracy."""
    reg = team_models(spark, data_dir, LEAGUE_SEARCH, league=True)
    return reg.read("summary").select("n_train", "n_test", "accuracy")


def logistic_pass_run(spark: SparkSession, data_dir: str, team: str = "KST") -> DataFrame:
    """Pass-or-run logistic regression for one team on standardized features.

    L2 penalty with C = 1: MLlib's mean loss plus regParam/2 * |w|^2 has the
    same optimum when regParam = 1 / training rows. Scaling is fitted on
    training rows only; missing values take the training medians first.
    """
    plays = (
        combined_plays(spark, data_dir)
        .filter((F.col("posteam") == team) & F.col("play_type").isin("pass", "run"))
        .withColumn("label_pass", is_pass().cast("double"))
    )
    vocab = encoding.vocabulary(plays, LOGISTIC_CATEGORICAL_FEATURES)
    layout = encoding.indicator_layout(vocab, LOGISTIC_CATEGORICAL_FEATURES)
    matrix = encoding.design_matrix(
        with_situation_flags(plays),
        layout,
        LOGISTIC_NUMERIC_FEATURES,
        LOGISTIC_CATEGORICAL_FEATURES,
        keep=("game_id", "play_id", "label_pass"),
    )
    split = ranking.holdout(matrix, ["posteam"], list(PLAY_KEY), TEST_FRACTION, SEED).drop("_h")
    # The team's design rows are written once; medians, scaling and the fit read them back
    # instead of parsing the landed files again for every step.
    split_path = os.path.join(new_run_dir(spark, "logistic"), "split")
    split.write.parquet(split_path)
    split = spark.read.parquet(split_path)
    width = split.agg(F.max(F.size("features"))).first()[0] or 0
    train = split.filter(F.col("split") == "train")
    filled = split.join(column_medians(train, width), "posteam", "left").withColumn("features", impute()).drop("medians")
    stats = encoding.column_stats(filled.filter(F.col("split") == "train"), width)
    counts = split.groupBy("split").count().collect()
    n_train = next((r["count"] for r in counts if r["split"] == "train"), 0)
    n_test = next((r["count"] for r in counts if r["split"] == "test"), 0)
    parts = max(1, math.ceil(n_train / LOGISTIC_ROWS_PER_PARTITION))
    scaled = encoding.standardize(filled, stats).withColumn("x", array_to_vector("scaled"))
    train_rows = scaled.filter(F.col("split") == "train").coalesce(parts).cache()
    lr = LogisticRegression(
        featuresCol="x",
        labelCol="label_pass",
        maxIter=LOGISTIC_MAX_ITER,
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
        family="binomial",
        tol=1e-6,
    )
    model = lr.fit(train_rows)
    acc = (
        model.transform(scaled.filter(F.col("split") == "test"))
        .agg(F.avg((F.col("prediction") == F.col("label_pass")).cast("double")))
        .first()[0]
    )
    converged = model.summary.totalIterations < LOGISTIC_MAX_ITER
    train_rows.unpersist()
    return spark.createDataFrame(
        [(n_train, n_test, float(acc or 0.0), bool(converged))],
        "n_train bigint, n_test bigint, accuracy double, converged boolean",
    )
