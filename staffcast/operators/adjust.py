"""Business adjustments of a daily forecast: floor, layered uplift rules and holiday factors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOOR_BELOW = 5.0


def floor_small(value: Column, below: float = FLOOR_BELOW) -> Column:
    """Values below ``below`` (negatives included) become 0; NULL stays NULL."""
    return F.when(value < F.lit(below), F.lit(0.0)).otherwise(value)


def daily_uplifts(rules: DataFrame, layers: Iterable[int] | None = None) -> DataFrame:
    """The factors that apply on each day, in ascending order of layers: ``day, uplifts``.

    Within a layer, the matching rule with the lowest priority counts. A rule matches the days
    of its inclusive range, or those on its ``weekday`` (Sunday = 1) if it names one.
    """
    if layers is not None:
        rules = rules.where(F.col("layer").isin(*layers))
    days = rules.where("start_date <= end_date").withColumn("day", F.explode(F.sequence("start_date", "end_date")))
    days = days.where(F.col("weekday").isNull() | (F.dayofweek("day") == F.col("weekday")))
    first = days.groupBy("day", "layer").agg(
        F.min(F.struct("priority", "start_date", "end_date", "weekday", "factor"))["factor"].alias("factor")
    )
    ordered = F.array_sort(F.collect_list(F.struct("layer", "factor")))
    return first.groupBy("day").agg(ordered["factor"].alias("uplifts"))


def with_adjusted(
    df: DataFrame, rules: DataFrame, value_col: str, date_col: str, out_col: str,
    layers: Iterable[int] | None = None, below: float = FLOOR_BELOW,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` after the floor and then every uplift layer. Nothing is rounded."""
    uplifts = daily_uplifts(rules, layers).withColumnRenamed("day", "_day")
    joined = df.join(uplifts, F.col(date_col) == F.col("_day"), "left")
    floored = floor_small(F.col(value_col), below)
    uplifted = F.aggregate("uplifts", floored.cast("double"), lambda value, factor: value * factor)
    return joined.withColumn(out_col, F.when(F.col("uplifts").isNull(), floored).otherwise(uplifted)).drop("_day", "uplifts")


def with_holiday_factor(df: DataFrame, factors: DataFrame, keys: dict[str, str], value_col: str, out_col: str) -> DataFrame:
    """Multiply ``value_col`` by every matching factor row; rows without one keep their value.

    ``keys`` maps columns of ``df`` to columns of ``factors``; they match
    exactly with NULL equal to NULL. A key with two factor rows yields two
    rows, a factor of 0 closes the day, and a matching row with a NULL factor
    gives NULL.
    """
    f = factors.select(
        *[F.col(src).alias(f"_h_{dst}") for dst, src in keys.items()],
        F.col("Factor").alias("factor"),
        F.lit(True).alias("_h_found"),
    )
    cond = [df[dst].eqNullSafe(f[f"_h_{dst}"]) for dst in keys]
    joined = df.join(f, cond, "left").drop(*[f"_h_{dst}" for dst in keys])
    adjusted = F.when(F.col("_h_found"), F.col(value_col) * F.col("factor")).otherwise(F.col(value_col))
    return joined.withColumn(out_col, adjusted).drop("_h_found")
