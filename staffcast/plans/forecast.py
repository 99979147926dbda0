"""Forecast jobs: baselines, learned models, the mean ensemble and the adjusted report.

All models learn the smoothed daily volume (``weekday_avg``) of every staff
group at once. The last two months of history are held out to score them;
the chosen members are then refitted on all history to forecast each
group's future days to the forecast end.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass
from functools import cached_property
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.dates import aligned_prior_date
from staffcast.operators import timeseries as ts
from staffcast.operators.adjust import with_adjusted
from staffcast.operators.evaluation import (
    METRIC_COLUMNS,
    forecast_table,
    mean_ensemble,
    naive_scale,
    pooled_accuracy,
    with_intervals,
)
from staffcast.operators.forecasting import ENSEMBLE_MEMBERS, MODELS, FittedModel, ModelSettings, fit_model
from staffcast.plans import volume_series as vs
from staffcast.session import stored
from staffcast.sources.artifacts import ArtifactStore, fingerprint
from staffcast.sources.tables import read_table

GROUP = vs.GROUP
REPORT_FROM = dt.date(2025, 1, 1)
#: Uplift layers of the report; later ones are optional.
REPORT_LAYERS = (1, 2)
BASELINES = ("weekday_mean", "last_year")
#: Raised whenever the inputs or learners of the models change, so that kept models are fitted anew.
MODEL_FORMAT = 3


# ---------------------------------------------------------------------------
# Shared preparation


@dataclass(frozen=True)
class Panel:
    """The smoothed history of all staff groups and the models fitted on it, prepared once and kept.

    With ``leak_free``, the two sides of the cutoff are smoothed separately. With ``cleaned``,
    outliers are replaced before smoothing. Tables and models are kept in the session's shared
    folder under a fingerprint of the volume table, so later jobs on the same input reuse them.
    """

    spark: SparkSession
    data_dir: str
    leak_free: bool = False
    cleaned: bool = False

    @cached_property
    def key(self) -> str:
        source = read_table(self.spark, self.data_dir, "staff_volume", ["date", GROUP, "volume"])
        return f"history-{fingerprint(source)}-{'cleaned' if self.cleaned else 'raw'}{'-sides' if self.leak_free else ''}"

    @cached_property
    def rows(self) -> DataFrame:
        """``Staff_group, date, weekday, weekday_avg`` and ``split``: train or holdout."""
        return ArtifactStore(self.spark).table(self.key, self._prepare)

    def _prepare(self) -> DataFrame:
        if self.cleaned:
            series = vs.clean_outliers(self.spark, self.data_dir).select(GROUP, "date", F.col("cleaned").alias("volume"))
        else:
            series = vs.daily_volume_series(self.spark, self.data_dir)
        smooth = stored(vs.smoothed(series), "smoothed-history")
        split, cutoff = vs.split_history(smooth)
        if self.leak_free and cutoff is not None:
            split, _ = vs.split_history(vs.smoothed(series, separate_after=cutoff), cutoff=cutoff)
        return split.select(GROUP, "date", "weekday", "weekday_avg", "split")

    def model(self, name: str, settings: ModelSettings | None = None, all_history: bool = False) -> FittedModel:
        """A model of the training rows, or of all rows with ``all_history``."""
        settings = settings or ModelSettings()
        options = hashlib.sha256(f"{MODEL_FORMAT} {settings}".encode()).hexdigest()[:16]
        rows = self.rows if all_history else self.rows.where("split = 'train'")

        def fit(path: str) -> None:
            fit_model(name, rows.select(GROUP, "date", "weekday_avg"), GROUP, "date", "weekday_avg", settings).save(path)

        key = f"{name}-{'all' if all_history else 'train'}-{options}-of-{self.key}"
        return FittedModel.load(self.spark, ArtifactStore(self.spark).folder(key, fit))

    def predict(
        self, rows: DataFrame, models: tuple[str, ...], settings: ModelSettings | None = None, all_history: bool = False
    ) -> DataFrame:
        """``rows`` with one column of predictions for each model.

        Two models are fitted at a time, so that one keeps the cluster busy while the other plans its next step.
        """
        self.rows  # prepared before any fit asks for it
        fit = inheritable_thread_target(self.spark)(lambda name: self.model(name, settings, all_history))
        with ThreadPool(2) as pool:
            fitted = pool.map(fit, models, chunksize=1)
        # A prediction takes far longer than its few bytes suggest, so Spark would leave all rows to one or two tasks.
        rows = rows.repartition(self.spark.sparkContext.defaultParallelism, GROUP, "date")
        for name, model in zip(models, fitted, strict=True):
            rows = model.predict(rows).withColumnRenamed("prediction", name)
        return rows


def split_panel(spark: SparkSession, data_dir: str, leak_free: bool = False, cleaned: bool = False) -> DataFrame:
    """The rows of ``Panel``."""
    return Panel(spark, data_dir, leak_free, cleaned).rows


def _holdout(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "holdout").select(GROUP, "date", "weekday", F.col("weekday_avg").alias("actual"))


def baseline_predictions(split: DataFrame) -> DataFrame:
    """Holdout rows beside two stand-in forecasts, one column each.

    ``weekday_mean``: the group's mean training value on the same weekday.
    ``last_year``: the group's value on the weekday-aligned date one year back.
    """
    holdout = _holdout(split)
    train = split.where(F.col("split") == "train")
    wmean = train.groupBy(F.col(GROUP).alias("_g"), F.col("weekday").alias("_w")).agg(
        F.avg("weekday_avg").alias("weekday_mean")
    )
    with_mean = holdout.join(
        wmean, holdout[GROUP].eqNullSafe(wmean["_g"]) & (holdout["weekday"] == wmean["_w"]), "left"
    ).drop("_g", "_w")
    prior = split.select(F.col(GROUP).alias("_g"), F.col("date").alias("_d"), F.col("weekday_avg").alias("last_year"))
    probe = with_mean.withColumn("_a", aligned_prior_date(F.col("date"), 1))
    return probe.join(
        prior, probe[GROUP].eqNullSafe(prior["_g"]) & (probe["_a"] == prior["_d"]), "left"
    ).drop("_g", "_d", "_a")


def long_scores(wide: DataFrame, models: tuple[str, ...]) -> DataFrame:
    """Wide prediction columns -> one row per model, group and date."""
    return wide.unpivot([GROUP, "date", "actual"], list(models), "model", "prediction").select(
        "model", GROUP, "date", "actual", "prediction"
    )


def _accuracy(split: DataFrame, scored: DataFrame) -> DataFrame:
    scale = naive_scale(_holdout(split), [GROUP], "date", "actual")
    return pooled_accuracy(scored, scale)


# ---------------------------------------------------------------------------
# Baseline jobs


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six pooled accuracy measures of the two stand-in forecasts on the holdout."""
    split = split_panel(spark, data_dir)
    return _accuracy(split, long_scores(baseline_predictions(split), BASELINES))


def baseline_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bounds around stand-in holdout forecasts from each model's holdout RMSE."""
    split = split_panel(spark, data_dir)
    scored = long_scores(baseline_predictions(split), BASELINES)
    out = with_intervals(scored, _accuracy(split, scored))
    return out.select("model", GROUP, "date", "actual", "prediction", "lower", "upper", "covered")


def baseline_ensemble_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the mean of the two stand-ins beside the stand-ins themselves."""
    split = split_panel(spark, data_dir)
    wide = mean_ensemble(baseline_predictions(split), BASELINES, "ensemble")
    return _accuracy(split, long_scores(wide, (*BASELINES, "ensemble")))


# ---------------------------------------------------------------------------
# Learned models


def holdout_forecast(
    spark: SparkSession, data_dir: str, model: str, settings: ModelSettings | None = None, leak_free: bool = False
) -> DataFrame:
    """Fit ``model`` on the training rows and predict every holdout row."""
    panel = Panel(spark, data_dir, leak_free)
    return panel.predict(_holdout(panel.rows).select(GROUP, "date", "actual"), (model,), settings).select(
        GROUP, "date", "actual", F.col(model).alias("prediction")
    )


def forecast_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree holdout forecast of the smoothed daily volume."""
    return holdout_forecast(spark, data_dir, "gbt")


def forecast_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest holdout forecast of the smoothed daily volume."""
    return holdout_forecast(spark, data_dir, "random_forest")


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend, seasonality and regressor model's holdout forecast."""
    return holdout_forecast(spark, data_dir, "additive")


def forecast_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-kernel ridge regression's holdout forecast."""
    return holdout_forecast(spark, data_dir, "kernel")


def forecast_additive_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive model of the date plus boosted trees on its residuals, on the holdout."""
    return holdout_forecast(spark, data_dir, "additive_boost")


def learned_leaderboard(
    spark: SparkSession, data_dir: str, models: tuple[str, ...] = MODELS, settings: ModelSettings | None = None
) -> DataFrame:
    """Holdout accuracy of each learned model and of the mean ensemble of the chosen members."""
    panel = Panel(spark, data_dir)
    split = panel.rows
    wide = panel.predict(_holdout(split).select(GROUP, "date", "actual"), models, settings)
    members = tuple(m for m in ENSEMBLE_MEMBERS if m in models)
    names = models
    if members:
        wide = mean_ensemble(wide, members, "ensemble")
        names = (*models, "ensemble")
    return _accuracy(split, long_scores(wide, names)).select("model", *METRIC_COLUMNS)


def ensemble_future(
    spark: SparkSession, data_dir: str, members: tuple[str, ...] = ENSEMBLE_MEMBERS, end: dt.date = vs.FORECAST_END,
    settings: ModelSettings | None = None,
) -> DataFrame:
    """Refit the members on all history, cleaned of outliers, and forecast every future day as their mean."""
    series = vs.daily_volume_series(spark, data_dir).select(GROUP, "date", "volume")
    frame = ts.future_frame(series, [GROUP], "date", vs.horizon_days(series, end), ["volume"])
    future = frame.where(F.col("is_future")).select(GROUP, "date")
    wide = Panel(spark, data_dir, cleaned=True).predict(future, members, settings, all_history=True)
    return mean_ensemble(wide, members, "forecast")


def forecast_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future days to the forecast end: boosted-tree and forest forecasts and their mean."""
    return ensemble_future(spark, data_dir)


def submodel_forecasts(
    spark: SparkSession, data_dir: str, members: tuple[str, ...] = ENSEMBLE_MEMBERS, z: float = 1.96,
    settings: ModelSettings | None = None,
) -> DataFrame:
    """History, holdout and future predictions of each ensemble member in one table.

    ``key`` is ``actual``, ``holdout`` or ``future``. Holdout rows carry the residual of the model
    that was trained up to the cutoff; its root mean square sets the bounds of all predictions.
    """
    panel = Panel(spark, data_dir, cleaned=True)
    split = panel.rows
    wide = panel.predict(_holdout(split).select(GROUP, "date", "actual"), members, settings)
    held = wide.unpivot([GROUP, "date", "actual"], list(members), "model", "value")
    held = stored(held.withColumn("residual", F.col("actual") - F.col("value")).drop("actual"), "holdout-forecasts")
    future = ensemble_future(spark, data_dir, members, settings=settings).unpivot([GROUP, "date"], list(members), "model", "value")
    margins = held.groupBy("model").agg((F.lit(z) * F.sqrt(F.avg(F.pow("residual", F.lit(2))))).alias("margin"))
    predicted = held.withColumn("key", F.lit("holdout")).unionByName(future.withColumn("key", F.lit("future")), True)
    predicted = predicted.join(margins, "model", "left").withColumns(
        {"lower": F.col("value") - F.col("margin"), "upper": F.col("value") + F.col("margin")}
    )
    actual = split.select(GROUP, "date", F.col("weekday_avg").alias("value"), F.lit("actual").alias("key"))
    return predicted.unionByName(actual, True).select(
        "model", "key", GROUP, "date", "value", "residual", "lower", "upper"
    )


# ---------------------------------------------------------------------------
# Adjusted report


def report_rows(spark: SparkSession, data_dir: str, end: dt.date = vs.FORECAST_END) -> DataFrame:
    """Loaded workbook rows plus each group's empty future days (from its own last date)."""
    typed = vs.load_staff_volume(spark, data_dir)
    return ts.future_frame(typed, [GROUP], "date", vs.horizon_days(typed, end), ["volume"])


def forecast_report(rows: DataFrame, forecast: DataFrame, rules: DataFrame, run_year: int = vs.RUN_YEAR) -> DataFrame:
    """The reported table per brand and day: actual and adjusted forecast volume with two prior years.

    ``rows`` has ``Staff_group``, ``date`` and ``volume`` (repeats allowed);
    ``forecast`` one value per group and date, taken from ``REPORT_FROM`` on.
    Forecasts are floored and uplifted per row, then summed per brand and day.
    """
    fc = forecast.where(F.col("date") >= F.lit(REPORT_FROM)).select(
        F.col(GROUP).alias("_g"), F.col("date").alias("_d"), F.col("forecast")
    )
    joined = rows.join(fc, rows[GROUP].eqNullSafe(fc["_g"]) & (rows["date"] == fc["_d"]), "left")
    adjusted = with_adjusted(joined, rules, "forecast", "date", "forecast", REPORT_LAYERS)
    return _report_from_adjusted(adjusted.drop("_g", "_d"), run_year)


def final_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the volume itself standing in for the forecast (layers 1 and 2 of the rules)."""
    rows = report_rows(spark, data_dir)
    # The stand-in forecast is each row's own volume, so it is attached per row.
    rules = read_table(spark, data_dir, "uplift_rules")
    fc = rows.withColumn("forecast", F.when(F.col("date") >= F.lit(REPORT_FROM), F.col("volume")))
    adjusted = with_adjusted(fc, rules, "forecast", "date", "forecast", REPORT_LAYERS)
    return _report_from_adjusted(adjusted)


def _report_from_adjusted(adjusted: DataFrame, run_year: int = vs.RUN_YEAR) -> DataFrame:
    per_brand = adjusted.groupBy(F.col(GROUP).alias("brand"), "date").agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("forecast"),
    )
    lagged = ts.prior_year_lags(per_brand, ["brand"], "date", "volume", [1, 2], lambda i: f"lag_volume_{run_year - i}")
    return lagged.select(
        F.lit("North America").alias("continent"),
        F.lit("United States").alias("country"),
        "brand",
        F.lit("voice").alias("channel"),
        "date",
        "volume",
        "forecast",
        f"lag_volume_{run_year - 1}",
        f"lag_volume_{run_year - 2}",
    )


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of forecast, actual and prior-year volume per brand and day from 2025 on."""
    final = final_forecast_table(spark, data_dir).where(F.col("date") >= F.lit(REPORT_FROM))
    return final.unpivot(
        ["brand", "date"], ["forecast", "volume", "lag_volume_2024", "lag_volume_2023"], "name", "value"
    )


def adjust_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor and every uplift layer applied to a per-group daily forecast.

    The stand-in forecast is the volume on history days and, on future days,
    the group's volume on the weekday-aligned date one year earlier.
    """
    series = vs.daily_volume_series(spark, data_dir).select(GROUP, "date", "volume")
    frame = ts.future_frame(series, [GROUP], "date", vs.horizon_days(series), ["volume"])
    prior = series.select(F.col(GROUP).alias("_g"), F.col("date").alias("_d"), F.col("volume").alias("_prior"))
    probe = frame.withColumn("_a", aligned_prior_date(F.col("date"), 1))
    joined = probe.join(
        prior, probe[GROUP].eqNullSafe(prior["_g"]) & (probe["_a"] == prior["_d"]) & F.col("is_future"), "left"
    )
    forecast = F.when(F.col("is_future"), F.col("_prior")).otherwise(F.col("volume"))
    out = joined.select(GROUP, "date", forecast.alias("forecast"))
    return with_adjusted(out, read_table(spark, data_dir, "uplift_rules"), "forecast", "date", "adjusted")


def volume_forecast(
    spark: SparkSession, data_dir: str, members: tuple[str, ...] = ENSEMBLE_MEMBERS, settings: ModelSettings | None = None
) -> DataFrame:
    """The full forecast job: ensemble forecast, business adjustments and prior-year comparison.

    Outliers are cleaned first. From ``REPORT_FROM`` to the last observed day the forecast is
    the smoothed actual; after it, the mean of the members refitted on all history.
    """
    split = split_panel(spark, data_dir, cleaned=True)
    smoothed_actual = split.select(GROUP, "date", F.col("weekday_avg").alias("forecast"))
    future = ensemble_future(spark, data_dir, members, settings=settings).select(GROUP, "date", "forecast")
    forecast = forecast_table(smoothed_actual, future, "ensemble").select(GROUP, "date", "forecast")
    rules = read_table(spark, data_dir, "uplift_rules")
    return forecast_report(report_rows(spark, data_dir), forecast, rules)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_SPLIT_SQL = vs.TIME_SERIES_SPLIT_SQL

_BASELINE_WIDE_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
h AS (SELECT Staff_group, date, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday, weekday_avg AS actual FROM s WHERE split = 'holdout'),
wm AS (SELECT Staff_group, dayofweek(date) + 1 AS weekday, AVG(weekday_avg) AS m FROM s WHERE split = 'train' GROUP BY ALL),
a AS ({vs.WEEKDAY_ALIGNED_DATES_SQL})
SELECT h.Staff_group, h.date, h.actual, wm.m AS weekday_mean, ly.weekday_avg AS last_year
FROM h
LEFT JOIN wm ON wm.Staff_group IS NOT DISTINCT FROM h.Staff_group AND wm.weekday = h.weekday
LEFT JOIN a ON a.date = h.date AND a.years_back = 1
LEFT JOIN s ly ON ly.Staff_group IS NOT DISTINCT FROM h.Staff_group AND ly.date = a.aligned_date
"""

_BASELINE_LONG_SQL = f"""
SELECT 'weekday_mean' AS model, Staff_group, date, actual, weekday_mean AS prediction FROM ({_BASELINE_WIDE_SQL})
UNION ALL
SELECT 'last_year', Staff_group, date, actual, last_year FROM ({_BASELINE_WIDE_SQL})
"""

_SCALE_SQL = f"""
SELECT AVG(d) AS scale FROM (
  SELECT ABS(weekday_avg - LAG(weekday_avg) OVER (PARTITION BY Staff_group ORDER BY date)) AS d
  FROM ({_SPLIT_SQL}) WHERE split = 'holdout')
"""


def _accuracy_sql(long_sql: str) -> str:
    return f"""
WITH r AS (SELECT * FROM ({long_sql}) WHERE prediction IS NOT NULL AND actual IS NOT NULL),
sc AS ({_SCALE_SQL}),
g AS (
  SELECT model, COUNT(*) AS n, AVG(ABS(actual - prediction)) AS mae,
         100 * AVG(CASE WHEN actual <> 0 THEN ABS(actual - prediction) / ABS(actual) END) AS mape,
         100 * AVG(CASE WHEN ABS(actual) + ABS(prediction) <> 0
                        THEN ABS(actual - prediction) / ((ABS(actual) + ABS(prediction)) / 2) END) AS smape,
         SQRT(AVG((actual - prediction) * (actual - prediction))) AS rmse,
         COVAR_SAMP(actual, prediction) AS c, VAR_SAMP(actual) AS va, VAR_SAMP(prediction) AS vp
  FROM r GROUP BY model
)
SELECT model, n, mae, mape, CASE WHEN sc.scale <> 0 THEN mae / sc.scale END AS mase, smape, rmse,
       CASE WHEN va * vp <> 0 THEN c * c / (va * vp) END AS rsq
FROM g, sc
"""


BASELINE_ACCURACY_SQL = _accuracy_sql(_BASELINE_LONG_SQL)

BASELINE_INTERVALS_SQL = f"""
WITH l AS (SELECT * FROM ({_BASELINE_LONG_SQL}) WHERE prediction IS NOT NULL),
acc AS ({BASELINE_ACCURACY_SQL})
SELECT l.model, l.Staff_group, l.date, l.actual, l.prediction,
       l.prediction - 1.96 * acc.rmse AS lower, l.prediction + 1.96 * acc.rmse AS upper,
       l.actual BETWEEN l.prediction - 1.96 * acc.rmse AND l.prediction + 1.96 * acc.rmse AS covered
FROM l JOIN acc ON acc.model = l.model
"""

BASELINE_ENSEMBLE_LEADERBOARD_SQL = _accuracy_sql(
    f"""{_BASELINE_LONG_SQL}
UNION ALL
SELECT 'ensemble', Staff_group, date, actual, (weekday_mean + last_year) / 2 FROM ({_BASELINE_WIDE_SQL})"""
)

_RULE_SQL = """
CASE WHEN f IS NULL THEN NULL ELSE
  (CASE WHEN f < 5 THEN 0 ELSE f END)
  * CASE WHEN date BETWEEN DATE '2025-02-18' AND DATE '2025-05-25' THEN 1.15
         WHEN date BETWEEN DATE '2025-05-27' AND DATE '2025-11-30' THEN 1.05 ELSE 1.0 END
  * CASE WHEN date BETWEEN DATE '2025-04-06' AND DATE '2025-05-18' THEN 1.05 ELSE 1.0 END
  {layer3}
END
"""

_LAYER3 = "* CASE WHEN date BETWEEN DATE '2025-11-15' AND DATE '2025-12-31' AND dayofweek(date) = 1 THEN 1.2 ELSE 1.0 END"

ADJUST_FORECAST_SQL = f"""
WITH ff AS ({vs.FUTURE_FRAME_SQL}),
s AS ({vs.DAILY_VOLUME_SERIES_SQL}),
a AS ({vs.WEEKDAY_ALIGNED_DATES_SQL}),
fc AS (
  SELECT ff.Staff_group, ff.date,
         CASE WHEN ff.is_future THEN p.volume ELSE ff.volume END AS f
  FROM ff
  LEFT JOIN (SELECT DISTINCT date, CAST(CASE WHEN day(CAST(date - INTERVAL 1 YEAR AS DATE)) = day(date)
                    THEN CAST(date - INTERVAL 1 YEAR AS DATE) END AS DATE) AS base FROM ff) b ON b.date = ff.date
  LEFT JOIN s p ON p.Staff_group IS NOT DISTINCT FROM ff.Staff_group
    AND p.date = CAST(b.base + CAST(((dayofweek(ff.date) - dayofweek(b.base)) % 7 + 7) % 7 AS INTEGER) AS DATE)
)
SELECT Staff_group, date, f AS forecast, {_RULE_SQL.format(layer3=_LAYER3)} AS adjusted FROM fc
"""

FINAL_FORECAST_TABLE_SQL = f"""
WITH t AS ({vs.LOAD_STAFF_VOLUME_SQL}),
h AS (SELECT CAST(DATE '2025-12-31' - MAX(date) AS INTEGER) AS h FROM t),
e AS (SELECT Staff_group, MAX(date) AS last FROM t GROUP BY Staff_group),
rows AS (
  SELECT Staff_group, date, volume FROM t
  UNION ALL
  SELECT e.Staff_group, CAST(e.last + CAST(r.i AS INTEGER) AS DATE), CAST(NULL AS DOUBLE)
  FROM e, h, range(1, 100000) r(i) WHERE r.i <= h.h
),
adj AS (
  SELECT Staff_group, date, volume,
         {_RULE_SQL.format(layer3="").replace("f IS NULL", "(CASE WHEN date >= DATE '2025-01-01' THEN volume END) IS NULL").replace("f < 5 THEN 0 ELSE f", "volume < 5 THEN 0 ELSE volume")} AS forecast
  FROM rows
),
b AS (
  SELECT Staff_group AS brand, date, COALESCE(SUM(volume), 0) AS volume, COALESCE(SUM(forecast), 0) AS forecast
  FROM adj GROUP BY ALL
),
l AS (
  SELECT b.*,
    (SELECT p.volume FROM b p WHERE p.brand IS NOT DISTINCT FROM b.brand AND p.date =
       CAST(CASE WHEN day(CAST(b.date - INTERVAL 1 YEAR AS DATE)) = day(b.date) THEN CAST(b.date - INTERVAL 1 YEAR AS DATE) END
            + CAST(((dayofweek(b.date) - dayofweek(CAST(b.date - INTERVAL 1 YEAR AS DATE))) % 7 + 7) % 7 AS INTEGER) AS DATE)) AS l1,
    (SELECT p.volume FROM b p WHERE p.brand IS NOT DISTINCT FROM b.brand AND p.date =
       CAST(CASE WHEN day(CAST(b.date - INTERVAL 2 YEAR AS DATE)) = day(b.date) THEN CAST(b.date - INTERVAL 2 YEAR AS DATE) END
            + CAST(((dayofweek(b.date) - dayofweek(CAST(b.date - INTERVAL 2 YEAR AS DATE))) % 7 + 7) % 7 AS INTEGER) AS DATE)) AS l2
  FROM b
)
SELECT 'North America' AS continent, 'United States' AS country, brand, 'voice' AS channel, date, volume, forecast,
       COALESCE(l1, LAG(l1) OVER (PARTITION BY brand ORDER BY date)) AS lag_volume_2024,
       COALESCE(l2, LAG(l2) OVER (PARTITION BY brand ORDER BY date)) AS lag_volume_2023
FROM l
"""

FORECAST_COMPARISON_SQL = f"""
WITH f AS (SELECT * FROM ({FINAL_FORECAST_TABLE_SQL}) WHERE date >= DATE '2025-01-01')
SELECT brand, date, 'forecast' AS name, forecast AS value FROM f
UNION ALL SELECT brand, date, 'volume', volume FROM f
UNION ALL SELECT brand, date, 'lag_volume_2024', lag_volume_2024 FROM f
UNION ALL SELECT brand, date, 'lag_volume_2023', lag_volume_2023 FROM f
"""


def publish_forecast_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Write the adjusted forecast as this month's snapshot for its channel and return that snapshot.

    Snapshots live below the session's shared folder (``spark.checkpoint.dir``)
    in ``forecast_snapshots``; a rerun in the same month replaces the month's
    partition and leaves earlier months alone.
    """
    from staffcast.session import shared_dir
    from staffcast.sources.snapshots import publish_snapshot, read_snapshot

    root = f"{shared_dir(spark)}/forecast_snapshots"
    label = publish_snapshot(volume_forecast(spark, data_dir), root, as_of or dt.date.today())
    return read_snapshot(spark, root, label, "voice")
