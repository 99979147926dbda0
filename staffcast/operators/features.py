"""Model features: calendar signature, Fourier terms, standardised time and series indicators.

Fitted state (means, deviations, the list of series levels) is learned from
training rows only and then applied to any rows, history or future; only
these few statistics reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.session import stored

# Calendar features kept for modelling, in output order. Derived from a date.
SIGNATURE_COLUMNS = (
    "date_index_num",
    "date_year",
    "date_half",
    "date_quarter",
    "date_month",
    "date_month_lbl",
    "date_day",
    "date_mday",
    "date_qday",
    "date_yday",
    "date_mweek",
    "date_wday",
    "date_wday_lbl",
    "date_mday7",
    "date_week",
    "date_week2",
    "date_week3",
    "date_week4",
)

TIME_COLUMNS = ("index_z", "year_z", "index_year")

FOURIER_PERIODS = (7, 14, 30, 90, 365)
FOURIER_ORDERS = (1, 2)


def _idiv(c: Column, d: int) -> Column:
    return F.floor(c / F.lit(d)).cast("int")


def calendar_signature(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the 18 calendar features of ``date_col`` (all built-in date functions, one projection)."""
    d = F.col(date_col)
    yday = F.dayofyear(d)
    week = _idiv(yday - 1, 7) + 1
    feats = {
        "date_index_num": F.unix_date(d).cast("bigint") * F.lit(86400),
        "date_year": F.year(d),
        "date_half": F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2)),
        "date_quarter": F.quarter(d),
        "date_month": F.month(d),
        "date_month_lbl": F.date_format(d, "MMMM"),
        "date_day": F.dayofmonth(d),
        "date_mday": F.dayofmonth(d),
        "date_qday": F.datediff(d, F.trunc(d, "quarter")) + 1,
        "date_yday": yday,
        "date_mweek": _idiv(F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2, 7) + 1,
        "date_wday": F.dayofweek(d),
        "date_wday_lbl": F.date_format(d, "EEEE"),
        "date_mday7": _idiv(F.dayofmonth(d), 7) + 1,
        "date_week": week,
        "date_week2": F.pmod(week, F.lit(2)),
        "date_week3": F.pmod(week, F.lit(3)),
        "date_week4": F.pmod(week, F.lit(4)),
    }
    return df.withColumns(feats)


def fourier_terms(
    df: DataFrame,
    date_col: str = "date",
    periods: Sequence[float] = FOURIER_PERIODS,
    orders: Sequence[int] = FOURIER_ORDERS,
) -> DataFrame:
    """Add ``sin_p<p>_k<k>`` and ``cos_p<p>_k<k>`` of ``2 pi k t / p``, t in days since 1970-01-01."""
    t = F.unix_date(F.col(date_col)).cast("double")
    cols = {}
    for p in periods:
        for k in orders:
            angle = F.lit(2.0 * math.pi * k) * t / F.lit(float(p))
            tag = f"p{p:g}_k{k}"
            cols[f"sin_{tag}"] = F.sin(angle)
            cols[f"cos_{tag}"] = F.cos(angle)
    return df.withColumns(cols)


@dataclass(frozen=True)
class TimeScaling:
    """Training mean and sample deviation of the time index (seconds) and of the year."""

    index_mean: float | None
    index_std: float | None
    year_mean: float | None
    year_std: float | None

    @classmethod
    def fit(cls, train: DataFrame, date_col: str = "date") -> TimeScaling:
        idx = F.unix_date(F.col(date_col)).cast("double") * F.lit(86400.0)
        yr = F.year(F.col(date_col)).cast("double")
        r = train.agg(
            F.avg(idx).alias("im"), F.stddev_samp(idx).alias("isd"), F.avg(yr).alias("ym"), F.stddev_samp(yr).alias("ysd")
        ).first()
        return cls(r["im"], r["isd"], r["ym"], r["ysd"])

    @staticmethod
    def _z(x: Column, mean: float | None, std: float | None) -> Column:
        if mean is None or std is None or not std > 0:
            return F.lit(None).cast("double")
        return (x - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame, date_col: str = "date") -> DataFrame:
        idx = F.unix_date(F.col(date_col)).cast("double") * F.lit(86400.0)
        yr = F.year(F.col(date_col)).cast("double")
        out = df.withColumns(
            {"index_z": self._z(idx, self.index_mean, self.index_std), "year_z": self._z(yr, self.year_mean, self.year_std)}
        )
        return out.withColumn("index_year", F.col("index_z") * F.col("year_z"))


def number_levels(rows: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key``, numbered from 0 in code-point order: ``key, _level``. Null has no number.

    The values are sorted in ranges side by side; a range starts where the one before it ends.
    """
    levels = rows.where(F.col(key).isNotNull()).select(key).distinct()
    # the upper bits of this id are the range, the lower 33 the place in it
    place = stored(levels.repartitionByRange(key).sortWithinPartitions(key).withColumn("_id", F.monotonically_increasing_id()), "levels")
    place = place.select(key, F.shiftright("_id", 33).alias("_range"), F.expr("_id & 8589934591").alias("_row"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = place.groupBy("_range").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    return place.join(starts, "_range").select(key, (F.col("_start") + F.col("_row")).cast("int").alias("_level"))
