"""Per-series window operators for daily panels keyed by ``(keys..., date)``.

Every operator takes the series keys and an explicit order column, so results
never depend on the order in which rows happen to arrive. Windows are always
partitioned by series, so each series is processed by one task and the
work spreads over as many tasks as there are series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.dates import aligned_prior_date

UNBOUNDED = Window.unboundedPreceding


def _series_window(keys: Sequence[str], order_col: str, descending: bool = False):
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    return Window.partitionBy(*keys).orderBy(order)


def interpolate_rows(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Fill NULLs linearly between the nearest non-NULL rows of the same series.

    Steps are rows, not calendar days. Leading NULLs take the first value and
    trailing NULLs the last one; a series without values stays NULL. Both
    neighbours come from running frames (one ascending, one descending), which
    Spark evaluates in a single pass per sort, unlike unbounded-following frames.
    """
    asc = _series_window(keys, order_col)
    desc = _series_window(keys, order_col, descending=True).rowsBetween(UNBOUNDED, 0)
    pos = "_pos"
    mark = F.when(F.col(value_col).isNotNull(), F.struct(F.col(pos).alias("i"), F.col(value_col).alias("v")))
    with_pos = df.withColumn(pos, F.row_number().over(asc))
    with_nb = with_pos.withColumns(
        {
            "_prev": F.last(mark, ignorenulls=True).over(asc.rowsBetween(UNBOUNDED, 0)),
            "_next": F.last(mark, ignorenulls=True).over(desc),
        }
    )
    prev_v, prev_i = F.col("_prev.v"), F.col("_prev.i")
    next_v, next_i = F.col("_next.v"), F.col("_next.i")
    between = prev_v + (next_v - prev_v) * (F.col(pos) - prev_i) / (next_i - prev_i)
    filled = F.coalesce(
        F.col(value_col),
        F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), between),
        prev_v,
        next_v,
    )
    return with_nb.withColumn(out_col, filled).drop(pos, "_prev", "_next")


def centred_mean(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out_col: str, half_width: int = 1) -> DataFrame:
    """Mean of the non-NULL values among the ``half_width`` rows either side and the row itself."""
    w = _series_window(keys, order_col).rowsBetween(-half_width, half_width)
    return df.withColumn(out_col, F.avg(value_col).over(w))


def fill_from_previous(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """A NULL takes the previous row's value, one step only (the previous value may be NULL too)."""
    w = _series_window(keys, order_col)
    return df.withColumn(out_col, F.coalesce(F.col(value_col), F.lag(value_col).over(w)))


def future_frame(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    horizon_days: int,
    value_cols: Sequence[str] = (),
    flag_col: str = "is_future",
) -> DataFrame:
    """Append ``horizon_days`` empty days after each series' own last date.

    History rows get ``flag_col`` false; future rows true with NULL values.
    A non-positive horizon adds nothing (``sequence`` would otherwise count down).
    """
    history = df.withColumn(flag_col, F.lit(False))
    if horizon_days <= 0:
        return history
    ends = df.groupBy(*keys).agg(F.max(date_col).alias("_last"))
    future = ends.where(F.col("_last").isNotNull()).select(
        *keys,
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias(date_col),
    )
    schema = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in value_cols:
        future = future.withColumn(c, F.lit(None).cast(schema[c]))
    return history.unionByName(future.withColumn(flag_col, F.lit(True)), allowMissingColumns=True)


def prior_year_lags(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    years: Sequence[int],
    name: Callable[[int], str],
    fill_once: bool = True,
) -> DataFrame:
    """Add one column per ``i`` in ``years``: the series' value on the weekday-aligned date ``i`` years back.

    ``df`` must have one row per ``(keys, date)``. Keys match NULL to NULL. An aligned date
    lies a whole number of weeks back, one of very few for each ``i``, so all lags are read in one pass over
    the sorted series. With ``fill_once``, a NULL lag takes the previous row's unfilled lag, one step only.
    """
    w = Window.partitionBy(*keys).orderBy(F.unix_date(date_col).cast("bigint"))
    lags = {}
    for i in years:
        back = F.datediff(F.col(date_col), aligned_prior_date(F.col(date_col), i))
        reach = sorted({(365 * i + leap_days) // 7 * 7 for leap_days in range(i // 4 + 2)})
        lags[name(i)] = F.coalesce(*[F.when(back == d, F.max(value_col).over(w.rangeBetween(-d, -d))) for d in reach])
    out = df.withColumns(lags)
    if fill_once:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lag(c).over(w)) for c in lags})
    return out


def gap_diagnostics(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Per series: rows, first and last date, and the spacing between consecutive dates in seconds.

    Quartiles interpolate linearly between sorted gaps (Spark's exact
    ``percentile``); a series has at most one row per day, so the gaps of one
    series stay small however many series there are.
    """
    w = _series_window(keys, date_col)
    gaps = df.withColumn(
        "_gap", (F.datediff(F.col(date_col), F.lag(date_col).over(w)) * F.lit(86400)).cast("double")
    )
    q = F.percentile(F.col("_gap"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.lit("day").alias("scale"),
        F.min("_gap").alias("gap_min"),
        q.alias("_q"),
        F.avg("_gap").alias("gap_mean"),
        F.max("_gap").alias("gap_max"),
    ).select(
        *keys,
        "n_obs",
        "start_date",
        "end_date",
        "scale",
        "gap_min",
        F.col("_q")[0].alias("gap_q1"),
        F.col("_q")[1].alias("gap_median"),
        "gap_mean",
        F.col("_q")[2].alias("gap_q3"),
        "gap_max",
    )


def holdout_cutoff(last_date: dt.date, months: int = 2) -> dt.date:
    """``last_date`` moved back ``months`` calendar months, clamped to the month's last day."""
    year, month = divmod(last_date.year * 12 + last_date.month - 1 - months, 12)
    month += 1
    for day in (last_date.day, 30, 29, 28):
        try:
            return dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(last_date)
