"""Group-by roll-ups and calendar completion of daily tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` per ``keys`` (NULL is a key value); an all-NULL sum gives 0.

    Spark combines partial sums on the map side, so one hot key never sends all
    of its rows through a single shuffle partition.
    """
    return df.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures])


def date_bounds(df: DataFrame, date_col: str) -> tuple[dt.date | None, dt.date | None]:
    """Smallest and largest non-NULL date; two scalars reach the driver."""
    row = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    return row["lo"], row["hi"]


def complete_calendar(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Sequence[str],
    lo: dt.date | None,
    hi: dt.date | None,
) -> DataFrame:
    """Give every key combination present in ``daily`` a row for each day from ``lo`` to ``hi``.

    Days a group lacks get 0 in every measure. Rows with a NULL date stay as
    they are. Instead of a null-safe join of a key x day grid, the grid rows
    (measures 0) are unioned with the data and summed again, which matches NULL
    keys naturally and costs a single shuffle.
    """
    if lo is None or hi is None:
        return daily
    groups = daily.select(*keys).distinct()
    grid = groups.select(
        *keys,
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(date_col),
        *[F.lit(0.0).alias(m) for m in measures],
    )
    return sum_by(daily.select(*keys, date_col, *measures).unionByName(grid), [*keys, date_col], measures)
