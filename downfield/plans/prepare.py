"""Jobs that prepare model inputs: vocabularies, design matrices, splits, folds,
class weights and scaled features, all per offence team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.config import FOREST_NUMERIC_FEATURES, PLAY_KEY, SEED, TEST_FRACTION, TUNING_FOLDS
from downfield.functions.flags import with_situation_flags
from downfield.operators import encoding, ranking
from downfield.plans.features import combined_plays
from downfield.plans.feed_sql import COMBINED_PLAYS_SQL


def flagged_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_situation_flags(combined_plays(spark, data_dir))


def team_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.vocabulary(combined_plays(spark, data_dir))


def matrix_of(plays: DataFrame) -> DataFrame:
    layout = encoding.indicator_layout(encoding.vocabulary(plays))
    return encoding.design_matrix(with_situation_flags(plays), layout)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_of(combined_plays(spark, data_dir))


def split_of(matrix: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    return ranking.holdout(matrix, ["posteam"], list(PLAY_KEY), fraction, seed).drop("_h")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(feature_matrix(spark, data_dir)).select("game_id", "play_id", "posteam", "split")


def holdout_split_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    m = feature_matrix(spark, data_dir).select("game_id", "play_id", "posteam")
    return ranking.holdout_hashed(m, list(PLAY_KEY), TEST_FRACTION, SEED)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(feature_matrix(spark, data_dir)).filter(F.col("split") == "train")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.balanced_weights(training_rows(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir).select("game_id", "play_id", "posteam", "label")
    folds = ranking.stratified_folds(train, ["posteam"], "label", list(PLAY_KEY), TUNING_FOLDS, SEED)
    return folds.select("game_id", "play_id", "posteam", "label", "fold")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = combined_plays(spark, data_dir)
    vocab = encoding.vocabulary(plays)
    rows = split_of(encoding.design_matrix(with_situation_flags(plays), encoding.indicator_layout(vocab)))
    # The width comes from the vocabulary, so the matrix is not computed once just to measure it.
    width = len(FOREST_NUMERIC_FEATURES) + design_indicators(vocab)
    stats = encoding.column_stats(rows.filter(F.col("split") == "train"), width)
    return encoding.standardize(rows, stats).select("game_id", "play_id", "posteam", "split", "scaled")


def design_indicators(vocab: DataFrame) -> int:
    """One number: the most indicator columns any team's design row has (levels not dropped)."""
    n = vocab.filter(~F.col("dropped")).groupBy("posteam").count().agg(F.max("count")).first()[0]
    return n or 0


# --- reference SQL -------------------------------------------------------------

_NUMERIC_SQL = ", ".join(f"CAST({n} AS DOUBLE)" for n in FOREST_NUMERIC_FEATURES)

MATRIX_SQL = COMBINED_PLAYS_SQL + f""",
flagged AS (
  SELECT *,
    CASE WHEN score_differential < 0 THEN 1 ELSE 0 END AS is_losing,
    CASE WHEN ydstogo <= 3 THEN 1 ELSE 0 END AS short_yardage,
    CASE WHEN ydstogo > 3 AND ydstogo <= 7 THEN 1 ELSE 0 END AS medium_yardage,
    CASE WHEN ydstogo > 7 THEN 1 ELSE 0 END AS long_yardage,
    CASE WHEN qtr <= 2 THEN 1 ELSE 0 END AS quarter_half,
    CASE WHEN half_seconds_remaining <= 120 THEN 1 ELSE 0 END AS clock_pressure,
    CASE WHEN yardline_100 <= 20 THEN 1 ELSE 0 END AS red_zone,
    CASE WHEN game_seconds_remaining <= 120 THEN 1 ELSE 0 END AS late_game
  FROM combined_plays WHERE posteam IS NOT NULL
),
levels AS (
  SELECT DISTINCT posteam, feature, value FROM (
    SELECT posteam, 'posteam_type' AS feature, posteam_type AS value FROM flagged
    UNION ALL SELECT posteam, 'defteam', defteam FROM flagged) WHERE value IS NOT NULL
),
vocab AS (
  SELECT posteam, feature, value,
         CAST(row_number() OVER (PARTITION BY posteam, feature ORDER BY value) - 1 AS INTEGER) AS position
  FROM levels
),
kept AS (
  SELECT * FROM vocab WHERE position > 0
),
matrix AS (
  SELECT f.game_id, f.play_id, f.posteam,
         list_concat([{_NUMERIC_SQL}],
           COALESCE((SELECT list(CASE WHEN (k.feature = 'posteam_type' AND k.value = f.posteam_type)
                                     OR (k.feature = 'defteam' AND k.value = f.defteam) THEN 1.0 ELSE 0.0 END
                                ORDER BY CASE k.feature WHEN 'posteam_type' THEN 1 ELSE 2 END, k.position)
                     FROM kept k WHERE k.posteam = f.posteam), [])) AS features,
         f.play_type AS label
  FROM flagged f
),
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY posteam
                        ORDER BY substr(md5('42:' || game_id || ':' || CAST(play_id AS VARCHAR)), 1, 15), game_id, play_id)
                      <= CEIL(COUNT(*) OVER (PARTITION BY posteam) * 0.2) THEN 'test' ELSE 'train' END AS split
  FROM matrix
)"""

TEAM_VOCABULARY_SQL = "WITH" + MATRIX_SQL + """
SELECT posteam, feature, value, position, position = 0 AS dropped, feature || '_' || value AS column_name FROM vocab"""

FEATURE_MATRIX_SQL = "WITH" + MATRIX_SQL + "\nSELECT * FROM matrix"

HOLDOUT_SPLIT_SQL = "WITH" + MATRIX_SQL + "\nSELECT game_id, play_id, posteam, split FROM split"

BALANCED_WEIGHTS_SQL = "WITH" + MATRIX_SQL + """,
counts AS (SELECT posteam, label, COUNT(*) AS rows FROM split WHERE split = 'train' GROUP BY posteam, label)
SELECT posteam, label, rows,
       SUM(rows) OVER (PARTITION BY posteam) / (COUNT(*) OVER (PARTITION BY posteam) * rows) AS weight
FROM counts"""

STRATIFIED_FOLDS_SQL = "WITH" + MATRIX_SQL + """
SELECT game_id, play_id, posteam, label,
       CAST((row_number() OVER (PARTITION BY posteam, label
             ORDER BY substr(md5('42:' || game_id || ':' || CAST(play_id AS VARCHAR)), 1, 15), game_id, play_id) - 1) % 2
            AS INTEGER) AS fold
FROM split WHERE split = 'train'"""
