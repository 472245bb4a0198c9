"""Cleaning rules: which parsed plays become model rows.

A row is kept when its play type is exactly one of the modelled types
(case and spaces count) and it is not a two-point try. A missing two-point
flag keeps the row, so the test is null-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.config import COMBINED_FIRST_SEASON, COMBINED_LAST_SEASON, MODELLED_PLAY_TYPES


def has_type() -> Column:
    return F.col("play_type").isNotNull()


def is_modelled_type(types=MODELLED_PLAY_TYPES) -> Column:
    return F.col("play_type").isin(list(types))


def not_two_point() -> Column:
    return ~F.col("two_point_attempt").eqNullSafe(1)


def drop_untyped(df: DataFrame) -> DataFrame:
    return df.filter(has_type())


def keep_types(df: DataFrame, types=MODELLED_PLAY_TYPES) -> DataFrame:
    return df.filter(is_modelled_type(types))


def drop_two_point(df: DataFrame) -> DataFrame:
    return df.filter(not_two_point())


def keep_seasons(df: DataFrame, first: int = COMBINED_FIRST_SEASON, last: int = COMBINED_LAST_SEASON) -> DataFrame:
    return df.filter(F.col("season").between(first, last))


def is_combined() -> Column:
    """Whether a row passes the rules and lies in the modelled seasons."""
    return is_modelled_type() & not_two_point() & F.col("season").between(COMBINED_FIRST_SEASON, COMBINED_LAST_SEASON)


def clean(df: DataFrame, types=MODELLED_PLAY_TYPES) -> DataFrame:
    """Apply the three row rules; Catalyst fuses them into one filter."""
    return drop_two_point(keep_types(drop_untyped(df), types))


def combined(cleaned: DataFrame, first: int = COMBINED_FIRST_SEASON, last: int = COMBINED_LAST_SEASON) -> DataFrame:
    return keep_seasons(cleaned, first, last)


def cleaning_summary(parsed: DataFrame, by: str = "season", types=MODELLED_PLAY_TYPES) -> DataFrame:
    """Per `by` value: parsed rows and how many each rule dropped, in rule order."""
    no_type = F.col("play_type").isNull()
    other = ~no_type & ~is_modelled_type(types)
    two_point = ~no_type & ~other & F.col("two_point_attempt").eqNullSafe(1)
    return (
        parsed.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("parsed"),
            F.count_if(no_type).alias("no_type"),
            F.count_if(other).alias("other_type"),
            F.count_if(two_point).alias("two_point"),
        )
        .withColumn("kept", F.col("parsed") - F.col("no_type") - F.col("other_type") - F.col("two_point"))
        .select(by, *[F.col(c).cast("bigint").alias(c) for c in ("parsed", "no_type", "other_type", "two_point", "kept")])
    )
