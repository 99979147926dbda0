"""Feature jobs: calendar signature, Fourier terms, standardised time, series levels, model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators import features as fe
from staffcast.operators.forecasting import feature_matrix as model_inputs
from staffcast.plans import volume_series as vs
from staffcast.session import stored

GROUP = vs.GROUP


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = vs.split_history(vs.smoothed(vs.daily_volume_series(spark, data_dir)))
    return split.where(F.col("split") == "train")


def calendar_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 calendar features of every history and future date."""
    dates = vs.future_frame(spark, data_dir).select("date").distinct()
    return fe.calendar_signature(dates).select("date", *fe.SIGNATURE_COLUMNS)


def fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly, fortnightly, monthly, quarterly and yearly sine and cosine terms of every date."""
    dates = vs.future_frame(spark, data_dir).select("date").distinct()
    return fe.fourier_terms(dates)


def normalized_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time index and year standardised with training statistics, and their product."""
    scaling = fe.TimeScaling.fit(_train_rows(spark, data_dir))
    rows = vs.future_frame(spark, data_dir).select(GROUP, "date")
    return scaling.transform(rows).select(GROUP, "date", *fe.TIME_COLUMNS)


def series_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff-group levels learned from training rows and each row's one-hot position."""
    levels = stored(fe.number_levels(_train_rows(spark, data_dir), GROUP), "series-levels")
    rows = vs.future_frame(spark, data_dir).select(GROUP, "date")
    return rows.join(levels, GROUP, "left").select(
        GROUP, "date", F.col("_level").alias("level_index"), F.lit(levels.count()).alias("levels")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model input per history and future row: calendar, standardised time and the series' indicator."""
    train = stored(_train_rows(spark, data_dir), "training-rows")
    rows = vs.future_frame(spark, data_dir).select(GROUP, "date", "is_future")
    return model_inputs(train, rows, GROUP, "date", "weekday_avg")


_DATES_SQL = f"SELECT DISTINCT date FROM ({vs.FUTURE_FRAME_SQL})"

CALENDAR_SIGNATURE_SQL = f"""
SELECT date,
  CAST(date - DATE '1970-01-01' AS BIGINT) * 86400 AS date_index_num,
  CAST(year(date) AS INTEGER) AS date_year,
  CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS date_half,
  CAST(quarter(date) AS INTEGER) AS date_quarter,
  CAST(month(date) AS INTEGER) AS date_month,
  strftime(date, '%B') AS date_month_lbl,
  CAST(day(date) AS INTEGER) AS date_day,
  CAST(day(date) AS INTEGER) AS date_mday,
  CAST(date - CAST(date_trunc('quarter', date) AS DATE) + 1 AS INTEGER) AS date_qday,
  CAST(dayofyear(date) AS INTEGER) AS date_yday,
  CAST((day(date) + dayofweek(CAST(date_trunc('month', date) AS DATE)) + 1 - 2) // 7 + 1 AS INTEGER) AS date_mweek,
  CAST(dayofweek(date) + 1 AS INTEGER) AS date_wday,
  strftime(date, '%A') AS date_wday_lbl,
  CAST(day(date) // 7 + 1 AS INTEGER) AS date_mday7,
  CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS date_week,
  CAST(((dayofyear(date) - 1) // 7 + 1) % 2 AS INTEGER) AS date_week2,
  CAST(((dayofyear(date) - 1) // 7 + 1) % 3 AS INTEGER) AS date_week3,
  CAST(((dayofyear(date) - 1) // 7 + 1) % 4 AS INTEGER) AS date_week4
FROM ({_DATES_SQL})
"""

FOURIER_FEATURES_SQL = f"""
WITH d AS (SELECT date, CAST(date - DATE '1970-01-01' AS DOUBLE) AS t FROM ({_DATES_SQL}))
SELECT date,
  {", ".join(f"sin(2 * pi() * {k} * t / {p}) AS sin_p{p}_k{k}, cos(2 * pi() * {k} * t / {p}) AS cos_p{p}_k{k}" for p in fe.FOURIER_PERIODS for k in fe.FOURIER_ORDERS)}
FROM d
"""

_TRAIN_SQL = f"SELECT * FROM ({vs.TIME_SERIES_SPLIT_SQL}) WHERE split = 'train'"

NORMALIZED_TIME_FEATURES_SQL = f"""
WITH s AS (
  SELECT AVG(CAST(date - DATE '1970-01-01' AS DOUBLE) * 86400) AS im,
         STDDEV_SAMP(CAST(date - DATE '1970-01-01' AS DOUBLE) * 86400) AS isd,
         AVG(CAST(year(date) AS DOUBLE)) AS ym, STDDEV_SAMP(CAST(year(date) AS DOUBLE)) AS ysd
  FROM ({_TRAIN_SQL})
), z AS (
  SELECT f.Staff_group, f.date,
         CASE WHEN isd > 0 THEN (CAST(f.date - DATE '1970-01-01' AS DOUBLE) * 86400 - im) / isd END AS index_z,
         CASE WHEN ysd > 0 THEN (CAST(year(f.date) AS DOUBLE) - ym) / ysd END AS year_z
  FROM ({vs.FUTURE_FRAME_SQL}) f, s
)
SELECT Staff_group, date, index_z, year_z, index_z * year_z AS index_year FROM z
"""

SERIES_LEVELS_SQL = f"""
WITH l AS (
  SELECT Staff_group, CAST(ROW_NUMBER() OVER (ORDER BY Staff_group COLLATE "binary") - 1 AS INTEGER) AS level_index
  FROM (SELECT DISTINCT Staff_group FROM ({_TRAIN_SQL}) WHERE Staff_group IS NOT NULL)
)
SELECT f.Staff_group, f.date, l.level_index, CAST((SELECT COUNT(*) FROM l) AS INTEGER) AS levels
FROM ({vs.FUTURE_FRAME_SQL}) f LEFT JOIN l ON l.Staff_group = f.Staff_group
"""


WEEKDAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def calendar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column for each weekday and month, per date of the history and the forecast."""
    dates = vs.future_frame(spark, data_dir).select("date").distinct()
    return dates.select(
        "date",
        *[(F.dayofweek("date") == i).cast("int").alias(f"wday_{name}") for i, name in enumerate(WEEKDAYS, 1)],
        *[(F.month("date") == i).cast("int").alias(f"month_{name}") for i, name in enumerate(MONTHS, 1)],
    )


CALENDAR_INDICATORS_SQL = "SELECT DISTINCT date, {} FROM ({})".format(
    ", ".join(
        [f"CAST(dayofweek(date) = {i} AS INTEGER) AS wday_{name}" for i, name in enumerate(WEEKDAYS)]
        + [f"CAST(month(date) = {i} AS INTEGER) AS month_{name}" for i, name in enumerate(MONTHS, 1)]
    ),
    vs.FUTURE_FRAME_SQL,
)
