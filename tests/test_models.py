"""Learned models: each must beat the per-group mean on the holdout; outlier cleaning finds planted spikes."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from staffcast.operators.features import number_levels
from staffcast.plans import features, forecast, volume_series
from staffcast.session import session_setting


@pytest.fixture(scope="module")
def group_mean_mae(spark, sf001):
    split = forecast.split_panel(spark, sf001)
    means = split.where("split = 'train'").groupBy(F.col("Staff_group").alias("_g")).agg(F.avg("weekday_avg").alias("m"))
    hold = split.where("split = 'holdout'")
    joined = hold.join(means, hold["Staff_group"].eqNullSafe(means["_g"]))
    return joined.select(F.avg(F.abs(F.col("weekday_avg") - F.col("m")))).first()[0]


def test_forest_stays_within_training_targets(spark, sf001):
    split = forecast.split_panel(spark, sf001)
    lo, hi = split.where("split = 'train'").agg(F.min("weekday_avg"), F.max("weekday_avg")).first()
    pred = forecast.holdout_forecast(spark, sf001, "random_forest")
    p_lo, p_hi = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi


def test_future_forecast_covers_every_future_day(spark, sf001):
    fut = forecast.forecast_future(spark, sf001).cache()
    frame = volume_series.future_frame(spark, sf001).where("is_future")
    assert fut.count() == frame.count()
    bad = fut.where(
        F.col("forecast").isNull() | (F.abs(F.col("forecast") - (F.col("gbt") + F.col("random_forest")) / 2) > 1e-9)
    ).count()
    assert bad == 0


def test_feature_matrix_has_one_width_at_any_number_of_series(spark, sf001):
    fm = features.feature_matrix(spark, sf001).cache()
    assert fm.count() == volume_series.future_frame(spark, sf001).count()
    # 16 numbers of the calendar, 3 of time, 7 weekday and 12 month indicators
    assert {r[0] for r in fm.select(F.size("features")).distinct().collect()} == {38}
    levels = features.series_levels(spark, sf001)
    ours = fm.select("Staff_group", "date", "series_index")
    assert ours.exceptAll(levels.select("Staff_group", "date", "level_index")).count() == 0


def test_series_are_numbered_in_code_point_order(spark):
    names = ["b", "a", "Z", "é", "aa", None, "b", "日"] + [f"group {i}" for i in range(500)]
    rows = spark.createDataFrame([(n,) for n in names], "name string").repartition(5)
    found = {r["name"]: r["_level"] for r in number_levels(rows, "name").collect()}
    assert found == {name: i for i, name in enumerate(sorted({n for n in names if n}))}
    assert number_levels(rows.limit(0), "name").count() == 0


@pytest.fixture()
def planted(spark, scratch_dir):
    """Made-up volumes with a fixed level for each group and weekday, and one spike."""
    start, rows = dt.date(2023, 1, 1), []
    for i in range((dt.date(2025, 6, 30) - start).days + 1):
        day = start + dt.timedelta(days=i)
        for group, level in (("north", 1500.0), ("south", 3000.0)):
            shape = 0.5 if day.weekday() >= 5 else 1.0
            rows.append((str(day), group, level * shape * (8 if i == 400 else 1)))
    spark.createDataFrame(rows, "date string, Staff_group string, volume double").write.parquet(f"{scratch_dir}/staff_volume.parquet")
    rule = (1, 1, dt.date(2025, 9, 1), dt.date(2025, 9, 30), None, 2.0)
    spark.createDataFrame(
        [rule], "layer int, priority int, start_date date, end_date date, weekday int, factor double"
    ).write.parquet(f"{scratch_dir}/uplift_rules.parquet")
    return scratch_dir


def test_volume_forecast_of_planted_series_and_reuse(spark, planted, monkeypatch):
    first = forecast.volume_forecast(spark, planted).toPandas()
    future = first[first["date"] > dt.date(2025, 6, 30)]
    assert future["date"].max() == dt.date(2025, 12, 31) and len(future) == 2 * 184
    for row in future.itertuples():
        level = {"north": 1500.0, "south": 3000.0}[row.brand] * (0.5 if row.date.weekday() >= 5 else 1.0)
        expected = level * (2 if row.date.month == 9 else 1)
        assert abs(row.forecast - expected) < 0.2 * expected, row
    past = first[(first["date"] >= dt.date(2025, 1, 20)) & (first["date"] <= dt.date(2025, 6, 30))]
    assert abs(past["forecast"] - past["volume"]).max() < 1e-6

    def never(*_, **__):
        raise AssertionError("a second job on the same input must not clean or fit")

    monkeypatch.setattr(forecast, "fit_model", never)
    monkeypatch.setattr(volume_series, "clean_outliers", never)
    again = forecast.volume_forecast(spark, planted).toPandas()
    assert again.sort_values(["brand", "date"]).reset_index(drop=True).equals(
        first.sort_values(["brand", "date"]).reset_index(drop=True)
    )


def test_predictions_are_spread_over_the_cluster(spark, planted):
    days = spark.createDataFrame([("north", dt.date(2025, 7, d)) for d in range(1, 31)], "Staff_group string, date date")
    rows = forecast.Panel(spark, planted).predict(days.coalesce(1), ())
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(rows.collect()) == sorted(days.collect())


def test_learned_leaderboard_scores_models_and_their_ensemble(spark, sf001, group_mean_mae):
    rows = {r["model"]: r for r in forecast.learned_leaderboard(spark, sf001, ("gbt", "random_forest")).collect()}
    assert set(rows) == {"gbt", "random_forest", "ensemble"}
    assert all(r["mae"] < group_mean_mae for r in rows.values())
    assert rows["ensemble"]["mae"] <= max(rows["gbt"]["mae"], rows["random_forest"]["mae"])


def test_submodel_forecasts_carry_residuals_and_bounds(spark, sf001):
    rows = forecast.submodel_forecasts(spark, sf001).toPandas()
    assert not rows.duplicated(["model", "key", "Staff_group", "date"]).any()
    actual = rows[rows["key"] == "actual"].set_index(["Staff_group", "date"])["value"]
    assert rows.loc[rows["key"] == "actual", ["model", "residual", "lower", "upper"]].isna().all(axis=None)
    for _, of_model in rows[rows["key"] != "actual"].groupby("model"):
        held = of_model[of_model["key"] == "holdout"]
        smoothed = actual.loc[list(zip(held["Staff_group"], held["date"], strict=True))].to_numpy()
        assert abs(held["residual"] - (smoothed - held["value"])).max() < 1e-6
        margin = 1.96 * (held["residual"] ** 2).mean() ** 0.5
        assert abs(of_model["upper"] - of_model["value"] - margin).max() < 1e-6
        assert abs(of_model["value"] - of_model["lower"] - margin).max() < 1e-6
        assert (of_model["key"] == "future").any()


def test_many_uplift_rules_keep_the_lowest_priority_of_each_layer(spark):
    from staffcast.operators.adjust import with_adjusted

    day = dt.date(2025, 3, 3)
    rules = spark.range(12_000).selectExpr(
        "1 as layer", "cast(id as int) as priority", "date'2025-03-01' as start_date", "date'2025-03-05' as end_date",
        "cast(if(id = 0, 1, null) as int) as weekday", "double(id + 1) as factor",
    )
    row = spark.createDataFrame([(day, 10.0), (dt.date(2025, 3, 9), 10.0), (None, 10.0)], "d date, v double")
    got = {r["d"]: r["out"] for r in with_adjusted(row, rules, "v", "d", "out").collect()}
    assert got == {day: 20.0, dt.date(2025, 3, 9): 10.0, None: 10.0}


def test_overlapping_settings_end_with_the_first_value(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    first, second = session_setting(spark, name, "3"), session_setting(spark, name, "3")
    first.__enter__(), second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(name) == "3"
    second.__exit__(None, None, None)
    assert spark.conf.get(name) == before
