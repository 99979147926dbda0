"""Daily staff-group volume: loading, series preparation, smoothing and prior-year comparisons.

The planning workbook holds one row per staff group and day, but dates arrive
in three forms, some rows repeat and some days are missing. ``daily_series``
reduces it to one row per group and day; every other job here works on that
series. Cleaning works per staff group *and weekday*, so each series is weekly:
neighbouring rows are the same weekday one week apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.dates import aligned_prior_date, parse_day_text, weekday_number
from staffcast.operators import timeseries as ts
from staffcast.sources.tables import read_table

GROUP = "Staff_group"
HISTORY_START = dt.date(2022, 1, 1)
FORECAST_END = dt.date(2025, 12, 31)
RUN_YEAR = 2025
LAG_DEPTH = 7
HOLDOUT_MONTHS = 2


# ---------------------------------------------------------------------------
# Library functions over DataFrames


def typed_volume(raw: DataFrame, start: dt.date = HISTORY_START, keep: tuple[str, ...] = ()) -> DataFrame:
    """Workbook rows with a parsed date on or after ``start``; rows whose date does not parse are dropped.

    NaN volumes become NULL. ``keep`` names extra columns to carry along.
    """
    volume = F.when(~F.isnan("volume"), F.col("volume"))
    parsed = raw.select(parse_day_text(F.col("date")).alias("date"), F.col(GROUP), volume.alias("volume"), *keep)
    return parsed.where(F.col("date") >= F.lit(start))


def daily_series(typed: DataFrame) -> DataFrame:
    """One row per group (NULL is a group) and day: mean of non-NULL volumes and the row count."""
    return typed.groupBy(GROUP, "date").agg(
        F.avg("volume").alias("volume"), F.count(F.lit(1)).alias("observations")
    )


def horizon_days(series: DataFrame, end: dt.date = FORECAST_END) -> int:
    """Days from the last date of the history to ``end`` (negative if the history runs past it)."""
    last = series.agg(F.max("date")).first()[0]
    return 0 if last is None else (end - last).days


def with_weekday(series: DataFrame) -> DataFrame:
    return series.withColumn("weekday", weekday_number(F.col("date")))


def interpolated(series: DataFrame, separate_after: dt.date | None = None) -> DataFrame:
    """``filled``: volume interpolated within each group and weekday series, by row.

    With ``separate_after``, rows after that day form series of their own.
    """
    rows, keys = _sided(with_weekday(series), separate_after)
    return ts.interpolate_rows(rows, keys, "date", "volume", "filled").drop("_after")


def smoothed(series: DataFrame, separate_after: dt.date | None = None) -> DataFrame:
    """``weekday_avg``: centred three-week mean of ``filled`` over the same weekday.

    By default a holdout's values reach the smoothed training values next to
    the cutoff. With ``separate_after`` set to the cutoff, each side is
    interpolated and smoothed on its own, so training targets never see holdout values.
    """
    rows, keys = _sided(with_weekday(series), separate_after)
    filled = ts.interpolate_rows(rows, keys, "date", "volume", "filled")
    return ts.centred_mean(filled, keys, "date", "filled", "weekday_avg").drop("_after")


def _sided(rows: DataFrame, separate_after: dt.date | None) -> tuple[DataFrame, list[str]]:
    if separate_after is None:
        return rows, [GROUP, "weekday"]
    return rows.withColumn("_after", F.col("date") > F.lit(separate_after)), [GROUP, "weekday", "_after"]


def split_history(
    smooth: DataFrame, months: int = HOLDOUT_MONTHS, cutoff: dt.date | None = None
) -> tuple[DataFrame, dt.date | None]:
    """Rows with a smoothed value, tagged ``train`` or ``holdout`` by one global cutoff.

    The cutoff is the latest date moved back ``months`` calendar months (or
    the given ``cutoff``); it is the same for every group, so a series that
    ended early has no holdout.
    """
    rows = smooth.where(F.col("weekday_avg").isNotNull())
    if cutoff is None:
        last = rows.agg(F.max("date")).first()[0]
        if last is None:
            return rows.withColumn("split", F.lit("train")), None
        cutoff = ts.holdout_cutoff(last, months)
    split = F.when(F.col("date") > F.lit(cutoff), F.lit("holdout")).otherwise(F.lit("train"))
    return rows.withColumn("split", split), cutoff


def aligned_dates(dates: DataFrame, depth: int = LAG_DEPTH) -> DataFrame:
    """Each date beside its weekday-aligned counterpart 1 to ``depth`` years back."""
    return dates.select(
        "date", F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("years_back")
    ).withColumn("aligned_date", aligned_prior_date(F.col("date"), F.col("years_back")))


def prior_year_volumes(series: DataFrame, keys: list[str], run_year: int = RUN_YEAR, depth: int = LAG_DEPTH) -> DataFrame:
    return ts.prior_year_lags(
        series, keys, "date", "volume", list(range(1, depth + 1)), lambda i: f"lag_volume_{run_year - i}"
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder


def load_staff_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed workbook rows from 2022 on, whatever form each date arrives in."""
    return typed_volume(read_table(spark, data_dir, "staff_volume", ["date", GROUP, "volume"]))


def daily_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One volume per staff group and day, the series every time-series job works on."""
    return daily_series(load_staff_volume(spark, data_dir))


def date_bounds_horizon(spark: SparkSession, data_dir: str, end: dt.date = FORECAST_END) -> DataFrame:
    """First and last day of the history and the days from its end to the forecast end."""
    series = daily_volume_series(spark, data_dir)
    return series.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")).select(
        "first_date", "last_date", F.datediff(F.lit(end), F.col("last_date")).alias("horizon_days")
    )


def series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff group: size, span and spacing of its dates."""
    return ts.gap_diagnostics(daily_volume_series(spark, data_dir), [GROUP], "date")


def interpolate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing volumes filled linearly within each staff group and weekday series."""
    return interpolated(daily_volume_series(spark, data_dir)).select(GROUP, "date", "weekday", "volume", "filled")


def weekday_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred three-week same-weekday mean, the target the forecast models learn."""
    return smoothed(daily_volume_series(spark, data_dir)).select(GROUP, "date", "weekday", "filled", "weekday_avg")


def future_frame(spark: SparkSession, data_dir: str, end: dt.date = FORECAST_END) -> DataFrame:
    """Each group's series plus empty future days up to ``end``, counted from the group's own last day."""
    series = daily_volume_series(spark, data_dir).select(GROUP, "date", "volume")
    return ts.future_frame(series, [GROUP], "date", horizon_days(series, end), ["volume"])


def fill_from_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing volume takes the previous row's volume in the same group, one step only."""
    series = daily_volume_series(spark, data_dir).select(GROUP, "date", "volume")
    return ts.fill_from_previous(series, [GROUP], "date", "volume", "value")


def weekday_aligned_dates(spark: SparkSession, data_dir: str, depth: int = LAG_DEPTH) -> DataFrame:
    """Each distinct day mapped to the same weekday one to ``depth`` years earlier."""
    return aligned_dates(daily_volume_series(spark, data_dir).select("date").distinct(), depth)


def prior_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's daily volume beside the same weekday in each of seven previous years."""
    series = daily_volume_series(spark, data_dir).select(GROUP, "date", "volume")
    return prior_year_volumes(series, [GROUP])


def volume_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, filled and smoothed volume stacked into one long table."""
    wide = smoothed(daily_volume_series(spark, data_dir))
    return wide.unpivot([GROUP, "date"], ["volume", "filled", "weekday_avg"], "name", "value")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume per staff group, year and month."""
    series = daily_volume_series(spark, data_dir)
    return series.groupBy(GROUP, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("volume").alias("total"), F.count(F.lit(1)).alias("days")
    )


def log_volume_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale volume, ``ln(1 + volume)``, which ``exp(x) - 1`` turns back exactly."""
    series = daily_volume_series(spark, data_dir)
    log_v = F.when(F.col("volume") > -1, F.log1p("volume"))
    return series.select(GROUP, "date", "volume", log_v.alias("log_volume"))


def time_series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed history split into training rows and a two-month holdout."""
    split, _ = split_history(smoothed(daily_volume_series(spark, data_dir)))
    return split.select(GROUP, "date", "weekday_avg", "split")


def attach_daily_driver(spark: SparkSession, data_dir: str, country: str = "united_states") -> DataFrame:
    """One country's daily units beside each staff group's daily volume."""
    series = daily_volume_series(spark, data_dir).select(GROUP, "date", "volume")
    units = read_table(spark, data_dir, "country_units", ["date", country]).select(
        F.col("date").alias("_units_date"), F.col(country).alias("units")
    )
    joined = series.join(units, series["date"] == units["_units_date"], "left")
    return joined.select(GROUP, "date", "volume", "units")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

LOAD_STAFF_VOLUME_SQL = r"""
WITH t AS (SELECT trim(date) AS d, Staff_group, volume FROM staff_volume),
p AS (
  SELECT CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE)
              WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(TRY_STRPTIME(d, '%Y-%m-%d %H:%M:%S') AS DATE)
              WHEN regexp_full_match(d, '[0-9]{1,6}') THEN DATE '1899-12-30' + CAST(d AS INTEGER)
         END AS date, Staff_group, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM t
)
SELECT date, Staff_group, volume FROM p WHERE date >= DATE '2022-01-01'
"""

DAILY_VOLUME_SERIES_SQL = f"""
SELECT Staff_group, date, AVG(volume) AS volume, COUNT(*) AS observations
FROM ({LOAD_STAFF_VOLUME_SQL}) GROUP BY ALL
"""

DATE_BOUNDS_HORIZON_SQL = f"""
SELECT MIN(date) AS first_date, MAX(date) AS last_date, CAST(DATE '2025-12-31' - MAX(date) AS INTEGER) AS horizon_days
FROM ({DAILY_VOLUME_SERIES_SQL})
"""

SERIES_DIAGNOSTICS_SQL = f"""
WITH s AS (SELECT Staff_group, date FROM ({DAILY_VOLUME_SERIES_SQL})),
g AS (
  SELECT Staff_group, date,
         CAST(date - LAG(date) OVER (PARTITION BY Staff_group ORDER BY date) AS DOUBLE) * 86400 AS gap
  FROM s
)
SELECT Staff_group, COUNT(*) AS n_obs, MIN(date) AS start_date, MAX(date) AS end_date, 'day' AS scale,
       MIN(gap) AS gap_min, quantile_cont(gap, 0.25) AS gap_q1, quantile_cont(gap, 0.5) AS gap_median,
       AVG(gap) AS gap_mean, quantile_cont(gap, 0.75) AS gap_q3, MAX(gap) AS gap_max
FROM g GROUP BY Staff_group
"""

INTERPOLATE_MISSING_SQL = f"""
WITH s AS (
  SELECT Staff_group, date, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday, volume,
         ROW_NUMBER() OVER (PARTITION BY Staff_group, dayofweek(date) ORDER BY date) AS k
  FROM ({DAILY_VOLUME_SERIES_SQL})
), n AS (
  SELECT *,
    MAX(CASE WHEN volume IS NOT NULL THEN k END) OVER (PARTITION BY Staff_group, weekday ORDER BY k
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i,
    MIN(CASE WHEN volume IS NOT NULL THEN k END) OVER (PARTITION BY Staff_group, weekday ORDER BY k
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS j
  FROM s
), v AS (
  SELECT n.*, a.volume AS va, b.volume AS vb FROM n
  LEFT JOIN s a ON a.Staff_group IS NOT DISTINCT FROM n.Staff_group AND a.weekday = n.weekday AND a.k = n.i
  LEFT JOIN s b ON b.Staff_group IS NOT DISTINCT FROM n.Staff_group AND b.weekday = n.weekday AND b.k = n.j
)
SELECT Staff_group, date, weekday, volume,
       COALESCE(volume, CASE WHEN va IS NOT NULL AND vb IS NOT NULL THEN va + (vb - va) * (k - i) / (j - i) END, va, vb) AS filled
FROM v
"""

WEEKDAY_MOVING_AVERAGE_SQL = f"""
SELECT Staff_group, date, weekday, filled,
       AVG(filled) OVER (PARTITION BY Staff_group, weekday ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS weekday_avg
FROM ({INTERPOLATE_MISSING_SQL})
"""

FUTURE_FRAME_SQL = f"""
WITH s AS (SELECT Staff_group, date, volume FROM ({DAILY_VOLUME_SERIES_SQL})),
h AS (SELECT CAST(DATE '2025-12-31' - MAX(date) AS INTEGER) AS h FROM s),
e AS (SELECT Staff_group, MAX(date) AS last FROM s GROUP BY Staff_group)
SELECT Staff_group, date, volume, false AS is_future FROM s
UNION ALL
SELECT e.Staff_group, CAST(e.last + CAST(r.i AS INTEGER) AS DATE) AS date, CAST(NULL AS DOUBLE) AS volume, true AS is_future
FROM e, h, range(1, 100000) r(i) WHERE r.i <= h.h
"""

FILL_FROM_PREVIOUS_SQL = f"""
SELECT Staff_group, date, volume,
       COALESCE(volume, LAG(volume) OVER (PARTITION BY Staff_group ORDER BY date)) AS value
FROM ({DAILY_VOLUME_SERIES_SQL})
"""

WEEKDAY_ALIGNED_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM ({DAILY_VOLUME_SERIES_SQL})),
b AS (
  SELECT date, CAST(y AS INTEGER) AS years_back,
         CASE WHEN day(CAST(date - to_years(CAST(y AS INTEGER)) AS DATE)) = day(date)
              THEN CAST(date - to_years(CAST(y AS INTEGER)) AS DATE) END AS base
  FROM d, range(1, 8) t(y)
)
SELECT date, years_back,
       CAST(base + CAST(((dayofweek(date) - dayofweek(base)) % 7 + 7) % 7 AS INTEGER) AS DATE) AS aligned_date
FROM b
"""

PRIOR_YEAR_VOLUME_SQL = f"""
WITH s AS (SELECT Staff_group, date, volume FROM ({DAILY_VOLUME_SERIES_SQL})),
a AS ({WEEKDAY_ALIGNED_DATES_SQL}),
l AS (
  SELECT s.Staff_group, s.date, s.volume, a.years_back, p.volume AS lag
  FROM s JOIN a ON a.date = s.date
  LEFT JOIN s p ON p.Staff_group IS NOT DISTINCT FROM s.Staff_group AND p.date = a.aligned_date
),
w AS (
  SELECT Staff_group, date, ANY_VALUE(volume) AS volume,
         MAX(lag) FILTER (WHERE years_back = 1) AS l1, MAX(lag) FILTER (WHERE years_back = 2) AS l2,
         MAX(lag) FILTER (WHERE years_back = 3) AS l3, MAX(lag) FILTER (WHERE years_back = 4) AS l4,
         MAX(lag) FILTER (WHERE years_back = 5) AS l5, MAX(lag) FILTER (WHERE years_back = 6) AS l6,
         MAX(lag) FILTER (WHERE years_back = 7) AS l7
  FROM l GROUP BY Staff_group, date
)
SELECT Staff_group, date, volume,
  COALESCE(l1, LAG(l1) OVER o) AS lag_volume_2024, COALESCE(l2, LAG(l2) OVER o) AS lag_volume_2023,
  COALESCE(l3, LAG(l3) OVER o) AS lag_volume_2022, COALESCE(l4, LAG(l4) OVER o) AS lag_volume_2021,
  COALESCE(l5, LAG(l5) OVER o) AS lag_volume_2020, COALESCE(l6, LAG(l6) OVER o) AS lag_volume_2019,
  COALESCE(l7, LAG(l7) OVER o) AS lag_volume_2018
FROM w WINDOW o AS (PARTITION BY Staff_group ORDER BY date)
"""

VOLUME_MEASURES_LONG_SQL = f"""
WITH m AS ({WEEKDAY_MOVING_AVERAGE_SQL}), i AS ({INTERPOLATE_MISSING_SQL})
SELECT i.Staff_group, i.date, 'volume' AS name, i.volume AS value FROM i
UNION ALL SELECT Staff_group, date, 'filled', filled FROM m
UNION ALL SELECT Staff_group, date, 'weekday_avg', weekday_avg FROM m
"""

MONTHLY_TOTALS_SQL = f"""
SELECT Staff_group, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       SUM(volume) AS total, COUNT(*) AS days
FROM ({DAILY_VOLUME_SERIES_SQL}) GROUP BY ALL
"""

LOG_VOLUME_TARGET_SQL = f"""
SELECT Staff_group, date, volume, CASE WHEN volume > -1 THEN ln(1 + volume) END AS log_volume
FROM ({DAILY_VOLUME_SERIES_SQL})
"""

TIME_SERIES_SPLIT_SQL = f"""
WITH m AS (SELECT Staff_group, date, weekday_avg FROM ({WEEKDAY_MOVING_AVERAGE_SQL}) WHERE weekday_avg IS NOT NULL),
c AS (SELECT CAST(MAX(date) - INTERVAL 2 MONTH AS DATE) AS cutoff FROM m)
SELECT Staff_group, date, weekday_avg, CASE WHEN date > cutoff THEN 'holdout' ELSE 'train' END AS split
FROM m, c
"""

ATTACH_DAILY_DRIVER_SQL = f"""
SELECT s.Staff_group, s.date, s.volume, u.united_states AS units
FROM ({DAILY_VOLUME_SERIES_SQL}) s LEFT JOIN country_units u ON u.date = s.date
"""


def clean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers and gaps replaced within each staff group and weekday series, in two passes."""
    from staffcast.operators.cleaning import clean_series

    series = with_weekday(daily_volume_series(spark, data_dir).select(GROUP, "date", "volume"))
    return clean_series(series, [GROUP, "weekday"], "date", "volume").select(
        GROUP, "date", "weekday", "volume", "cleaned", "is_outlier"
    )
