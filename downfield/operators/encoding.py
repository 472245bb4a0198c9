"""Design matrices: numeric features plus one-hot indicators per team.

Each team has its own vocabulary of categorical levels. Levels are sorted
by code point; the first is the dropped baseline and each other level
becomes an indicator column `<feature>_<level>`, placed after the numeric
columns. A null or unseen level gives all zeros. Vocabularies are small
(one row per level per team) and are joined to plays by team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.config import CATEGORICAL_FEATURES, FOREST_NUMERIC_FEATURES
from downfield.workspace import with_known_size


def vocabulary(plays: DataFrame, cats=CATEGORICAL_FEATURES, by: str = "posteam") -> DataFrame:
    """One row per (team, feature, level): position from 0, the baseline flagged as dropped."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cats]))
    levels = (
        plays.filter(F.col(by).isNotNull())
        .select(by, pairs.alias("p"))
        .select(by, "p.feature", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy(by, "feature").orderBy("value")
    return levels.select(
        by,
        "feature",
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
    ).select(
        by,
        "feature",
        "value",
        "position",
        (F.col("position") == 0).alias("dropped"),
        F.concat(F.col("feature"), F.lit("_"), F.col("value")).alias("column_name"),
    )


def indicator_layout(vocab: DataFrame, cats=CATEGORICAL_FEATURES, by: str = "posteam") -> DataFrame:
    """Per team, the ordered indicator columns as (feature, value, column_name) structs.

    Ordered by the categorical feature order, then level position.
    """
    cat_order = F.array_position(F.array(*[F.lit(c) for c in cats]), F.col("feature"))
    level = F.when(~F.col("dropped"), F.struct(cat_order.alias("o"), "position", "feature", "value", "column_name"))
    # Every team keeps a row, with an empty list when it has no indicator columns.
    return vocab.groupBy(by).agg(F.sort_array(F.collect_list(level)).alias("_levels"))


def feature_names(layout: DataFrame, numeric=FOREST_NUMERIC_FEATURES, by: str = "posteam") -> DataFrame:
    """Per team, the ordered names of its encoded columns."""
    return layout.select(
        by,
        F.concat(F.array(*[F.lit(n) for n in numeric]), F.transform("_levels", lambda s: s["column_name"])).alias(
            "feature_names"
        ),
    )


def _indicators(cats) -> Column:
    def one(s):
        hit = F.lit(False)
        for c in cats:
            hit = hit | ((s["feature"] == c) & (F.col(c) == s["value"]))
        return F.when(hit, 1.0).otherwise(0.0)

    return F.transform(F.coalesce(F.col("_levels"), F.array().cast("array<struct<o:int,position:int,feature:string,value:string,column_name:string>>")), one)


def design_matrix(
    plays: DataFrame,
    layout: DataFrame,
    numeric=FOREST_NUMERIC_FEATURES,
    cats=CATEGORICAL_FEATURES,
    by: str = "posteam",
    keep=("game_id", "play_id"),
    label: str | None = "play_type",
) -> DataFrame:
    """One row per play with a team: `features` (numeric, then indicators) and `label`."""
    numbers = F.array(*[F.col(n).cast("double") for n in numeric])
    joined = plays.filter(F.col(by).isNotNull()).join(with_known_size(layout, "layout"), by, "left")
    cols = [*keep, by, F.concat(numbers, _indicators(cats)).alias("features")]
    if label:
        cols.append(F.col(label).alias("label"))
    return joined.select(*cols)


def medians_for_gaps(rows: DataFrame, col: str = "features") -> list[Column]:
    """Per vector position, an aggregate giving the approximate median of its values.

    It is null for a position where none of `rows` lacks a value: there is
    nothing to fill, and a sketch of its values would only take memory.
    """
    width = rows.agg(F.max(F.size(col))).first()[0] or 0
    if not width:
        return []
    # Rows of single values: one aggregate per position over whole vectors takes several times as long.
    missing = rows.select(F.posexplode(col).alias("i", "value")).where("value is null")
    gaps = {r["i"] for r in missing.select("i").distinct().collect()}
    return [F.percentile_approx(F.get(col, F.lit(i)), 0.5) if i in gaps else F.lit(None).cast("double") for i in range(width)]


def column_stats(rows: DataFrame, width: int, by: str = "posteam", col: str = "features") -> DataFrame:
    """Per team, mean and population deviation of each vector position over non-null values.

    One aggregate per position over the whole group, with map-side partial
    aggregation, instead of exploding every vector.
    """
    aggs = []
    for i in range(width):
        v = F.try_element_at(F.col(col), F.lit(i + 1))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    stats = rows.groupBy(by).agg(*aggs)
    return stats.select(
        by,
        F.array(*[F.col(f"m{i}") for i in range(width)]).alias("_means"),
        F.array(*[F.col(f"s{i}") for i in range(width)]).alias("_sds"),
    )


def standardize(rows: DataFrame, stats: DataFrame, by: str = "posteam", col: str = "features", out: str = "scaled") -> DataFrame:
    """(x - mean) / deviation per position; a constant column gives 0 and null stays null."""

    def scale(x, i):
        m = F.element_at(F.col("_means"), i + 1)
        s = F.element_at(F.col("_sds"), i + 1)
        return F.when(x.isNull(), F.lit(None).cast("double")).when((s == 0) | s.isNull(), F.lit(0.0)).otherwise((x - m) / s)

    return rows.join(with_known_size(stats, "column-stats"), by, "left").withColumn(out, F.transform(F.col(col), scale)).drop("_means", "_sds")


def balanced_weights(train: DataFrame, by: str = "posteam", label: str = "label") -> DataFrame:
    """weight = group rows / (classes present * class rows), per (group, class)."""
    counts = train.groupBy(by, label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(by)
    return counts.select(
        by,
        label,
        "rows",
        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"),
    )
