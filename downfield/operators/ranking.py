"""Exact per-group ranks in hash order, without sorting a group in one task.

A row's rank inside its group is the number of group rows with a smaller
(hash, key) plus one. Rows are first counted per (group, hash bucket), the
top bits of the hash. Cumulative bucket counts give each bucket's offset,
and rows are ranked only inside their bucket. A group holding a third of
all rows is thereby spread over up to 2**bucket_bits tasks, and the bucket
table never has more rows than the input.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.hashing import HASH_BITS, key_hash
from downfield.workspace import with_known_size

# Groups of up to so many rows are numbered in one task each.
ROWS_PER_TASK = 100_000


def hash_rank(
    df: DataFrame,
    by: list[str],
    hash_col: str,
    tie_cols: list[str],
    bucket_bits: int = 16,
) -> DataFrame:
    """Add `_rank` (1-based, in (hash, tie) order) and `_group_rows` per group `by`."""
    b = df.withColumn("_bucket", F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits))
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*by)).alias("_group_rows"),
    )
    within = Window.partitionBy(*by, "_bucket").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    return (
        b.join(offsets, [*by, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )


def test_rows_for(n_col: str, fraction: float) -> F.Column:
    """ceil(fraction * n), in exact decimal arithmetic."""
    return F.ceil(F.col(n_col) * F.lit(Decimal(str(fraction)))).cast("bigint")


def holdout(df: DataFrame, by: list[str], key: list[str], fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) test rows per group, chosen by a seeded key hash.

    Adds `split` ('train' or 'test') and `_h`, the key hash.
    """
    h = df.withColumn("_h", key_hash(seed, *key))
    ranked = hash_rank(h, by, "_h", key)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") <= test_rows_for("_group_rows", fraction), "test").otherwise("train")
    ).drop("_rank", "_group_rows")


def holdout_hashed(df: DataFrame, key: list[str], fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Test when the key hash falls below fraction * 2**60: no grouping, approximate sizes."""
    threshold = int(Decimal(str(fraction)) * (1 << HASH_BITS))
    h = key_hash(seed, *key)
    return df.withColumn("split", F.when(h < F.lit(threshold), "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, by: list[str], label: str, key: list[str], k: int = 2, seed: int = 42
) -> DataFrame:
    """Fold = (rank - 1) mod k inside each (group, label), in seeded hash order.

    Fold sizes of a (group, label) differ by at most one.
    """
    h = df.withColumn("_fh", key_hash(seed, *key))
    ranked = hash_rank(h, [*by, label], "_fh", key)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_group_rows", "_fh")


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on `cols` where null matches null (still planned as an equi-join)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    # By name: the right keys are renamed, and both sides may share lineage (a self-join).
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in cols])


def ordered_rank(df: DataFrame, by: list[str], order_cols: list[str], spread_col: str, buckets: int = 64, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add `_rank`: the 1-based row number in `order_cols` order (ascending, nulls first) within `by`.

    The same as `row_number()` over a window per group, without sorting a
    large group in one task. Groups of up to `rows_per_task` rows are numbered
    by that window, which moves each row once; only larger ones are cut into
    slices (see `_sliced_rank`). Ties in the order are numbered in no fixed
    order, as by `row_number()`.
    """
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rank_n")).where(F.col("_rank_n") > rows_per_task)
    large = with_known_size(sizes.select(*by, F.lit(True).alias("_rank_large")), "large-groups")
    within = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    whole = lambda rows: rows.withColumn("_rank", F.row_number().over(within).cast("bigint"))
    if large.isEmpty():
        return whole(df)
    marked = _join_null_safe(df, large, by)
    small, rest = (marked.where(c).drop("_rank_large") for c in ("_rank_large is null", "_rank_large"))
    return whole(small).unionByName(_sliced_rank(rest, by, order_cols, spread_col, buckets))


def _sliced_rank(df: DataFrame, by: list[str], order_cols: list[str], spread_col: str, buckets: int) -> DataFrame:
    """`ordered_rank` for groups too large for one task.

    `spread_col` is a numeric column of `order_cols`; the columns before it
    form a prefix. Per group, a sketch of `spread_col`'s quantiles bounds
    `buckets` slices of about equal numbers of rows, so far-off values do no
    harm, and (prefix, slice) follows the order. Rows are counted per (group,
    prefix, slice), cumulative counts give each slice's offset, and rows are
    numbered only inside their slice.
    """
    prefix = order_cols[: order_cols.index(spread_col)]
    quantiles = F.percentile_approx(spread_col, [i / buckets for i in range(1, buckets)])
    bounds = df.groupBy(*by).agg(F.array_distinct(quantiles).alias("_rank_bounds"))
    # Nulls sort first.
    slice_of = F.when(F.col(spread_col).isNull(), -1).otherwise(F.size(F.filter("_rank_bounds", lambda bound: bound < F.col(spread_col))))
    b = _join_null_safe(df, bounds, by).withColumn("_rank_slice", slice_of).drop("_rank_bounds")
    counts = b.groupBy(*by, *prefix, "_rank_slice").agg(F.count(F.lit(1)).alias("_rank_n"))
    before = (
        Window.partitionBy(*by)
        .orderBy(*[F.col(c).asc_nulls_first() for c in prefix], "_rank_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*by, *prefix, "_rank_slice", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
    within = Window.partitionBy(*by, *prefix, "_rank_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return (
        _join_null_safe(b, offsets, [*by, *prefix, "_rank_slice"])
        .withColumn("_rank", F.col("_rank_offset") + F.row_number().over(within))
        .drop("_rank_slice", "_rank_offset")
    )
