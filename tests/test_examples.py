"""Hand-computed cases for the rules that are easy to get subtly wrong."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from staffcast.functions.dates import aligned_prior_date, parse_day_text
from staffcast.operators import timeseries as ts
from staffcast.operators.adjust import with_adjusted
from staffcast.operators.roster import active_front_line, headcount
from staffcast.operators.rollups import complete_calendar, sum_by

D = dt.date
TS = dt.datetime

EXPORT_DDL = (
    "queue string, startinterval timestamp_ntz, contacts_incoming double, contacts_handled_incoming double, "
    "contacts_abandoned_in_30_seconds double, service_level_60_seconds string"
)
MAPPING = [
    ("queue", "queue", "Yes"),
    ("startinterval", "startinterval", "No"),
    ("interaction_date", "interaction_date", "Yes"),
    ("contacts_incoming", "calls_incoming", "Yes"),
    ("contacts_handled_incoming", "calls_handled_inbound", "Yes"),
    ("contacts_abandoned_in_30_seconds", "calls_abandoned_30s", "Yes"),
    ("service_level_60_seconds", "service_level", "Yes"),
]
DIRECTORY = [("Europe", "France", "Verdant", 1, "Support", "Voice"), ("Europe", "France", "Verdant", 2, "Support", "Voice")]
DIRECTORY_DDL = "continent string, country string, brand string, queue bigint, category string, channel string"


def _exports(spark, rows):
    return spark.createDataFrame(rows, EXPORT_DDL)


def test_day_text_forms(spark):
    texts = ["2024-03-01", "2024-03-01 00:00:00", "45658", " 45352 ", "2024-02-30", "March 1", None, "1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_text(F.col("t"))).collect()]
    assert got == [D(2024, 3, 1), D(2024, 3, 1), D(2025, 1, 1), D(2024, 3, 1), None, None, None, None]


def _series(spark, values, start=D(2025, 1, 6), step=7):
    rows = [("g", start + dt.timedelta(days=step * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "g string, date date, v double")


def test_interpolation_by_row(spark):
    out = ts.interpolate_rows(_series(spark, [None, 10.0, None, None, 40.0, None]), ["g"], "date", "v", "f")
    assert [r["f"] for r in out.orderBy("date").collect()] == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_interpolation_without_values_stays_null(spark):
    out = ts.interpolate_rows(_series(spark, [None, None]), ["g"], "date", "v", "f")
    assert [r["f"] for r in out.collect()] == [None, None]


def test_centred_weekday_mean(spark):
    out = ts.centred_mean(_series(spark, [10.0, 20.0, 60.0, 30.0]), ["g"], "date", "v", "m")
    got = [r["m"] for r in out.orderBy("date").collect()]
    assert got == pytest.approx([15.0, 30.0, 36.666666666, 45.0])


def test_fill_from_previous_is_one_step(spark):
    out = ts.fill_from_previous(_series(spark, [5.0, None, None, 8.0], step=1), ["g"], "date", "v", "f")
    assert [r["f"] for r in out.orderBy("date").collect()] == [5.0, 5.0, None, 8.0]


@pytest.mark.parametrize(
    "day,years,expected",
    [
        (D(2025, 1, 6), 1, D(2024, 1, 8)),
        (D(2025, 3, 3), 2, D(2023, 3, 6)),
        (D(2025, 1, 6), 5, D(2020, 1, 6)),
        (D(2025, 3, 3), 5, D(2020, 3, 9)),
        (D(2024, 2, 29), 1, None),
        (D(2024, 2, 29), 4, D(2020, 3, 5)),
    ],
)
def test_weekday_aligned_date(spark, day, years, expected):
    got = spark.createDataFrame([(day,)], "d date").select(aligned_prior_date(F.col("d"), years)).first()[0]
    assert got == expected


def test_prior_year_lags_follow_aligned_dates_without_a_join(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(i) for i in range(4000) if i % 11]
    rows = [(g, d, None if d.day == 5 else float(d.toordinal() + at)) for at, g in enumerate(("a", None)) for d in days]
    df = spark.createDataFrame(rows, "g string, date date, v double")
    years = range(1, 8)
    out = ts.prior_year_lags(df, ["g"], "date", "v", years, lambda i: f"lag_{i}", fill_once=False)
    assert "Join" not in out._jdf.queryExecution().toString()
    aligned = df.select("g", "date", *[aligned_prior_date(F.col("date"), i).alias(f"lag_{i}") for i in years]).collect()
    value = {(g, d): v for g, d, v in rows}
    expected = {(r["g"], r["date"]): [value.get((r["g"], r[f"lag_{i}"])) for i in years] for r in aligned}
    assert {(r["g"], r["date"]): [r[f"lag_{i}"] for i in years] for r in out.collect()} == expected


def test_aligned_dates_keep_weekday(spark):
    days = spark.range(0, 3000).select(F.date_add(F.lit(D(2016, 1, 1)), F.col("id").cast("int")).alias("d"))
    out = days.select("d", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("i")).withColumn(
        "a", aligned_prior_date(F.col("d"), F.col("i"))
    )
    bad = out.where(F.col("a").isNotNull() & (F.dayofweek("a") != F.dayofweek("d"))).count()
    assert bad == 0
    offsets = {r[0] for r in out.where("i = 5").select(F.datediff("d", "a")).distinct().collect() if r[0] is not None}
    assert offsets <= {1820, 1827}


RULES = [
    (1, 1, D(2025, 2, 18), D(2025, 5, 25), None, 1.15),
    (1, 2, D(2025, 5, 27), D(2025, 11, 30), None, 1.05),
    (2, 1, D(2025, 4, 6), D(2025, 5, 18), None, 1.05),
    (3, 1, D(2025, 11, 15), D(2025, 12, 31), 2, 1.2),
]
RULES_DDL = "layer int, priority int, start_date date, end_date date, weekday int, factor double"


@pytest.mark.parametrize(
    "day,value,expected",
    [
        (D(2025, 2, 17), 100.0, 100.0),
        (D(2025, 2, 18), 100.0, 115.0),
        (D(2025, 4, 6), 100.0, 120.75),
        (D(2025, 4, 6), 4.9, 0.0),
        (D(2025, 4, 6), 5.0, 6.0375),
        (D(2025, 5, 19), 100.0, 115.0),
        (D(2025, 5, 26), 100.0, 100.0),
        (D(2025, 11, 30), 100.0, 105.0),
        (D(2025, 11, 30), None, None),
        (D(2025, 12, 1), 100.0, 120.0),
        (D(2025, 4, 6), -3.0, 0.0),
    ],
)
def test_floor_and_layered_uplifts(spark, day, value, expected):
    rules = spark.createDataFrame(RULES, RULES_DDL)
    row = spark.createDataFrame([(day, value)], "d date, v double")
    got = with_adjusted(row, rules, "v", "d", "adjusted").first()["adjusted"]
    assert got == (None if expected is None else pytest.approx(expected))


ROSTER = [
    # made-up staff rows for the test
    (1, "Active", "Voice, Chat", D(2025, 3, 1), "Agent"),
    (2, "Active", "Voice", D(2024, 1, 1), None),
    (3, "Active", "Back Office,Voice", D(2024, 1, 1), "Agent"),
    (4, "Active", "Back Office", D(2024, 1, 1), "Agent"),
    (5, "Active", "Voice", D(2024, 1, 1), "MVP Agent"),
    (6, "Active", "Voice", D(2024, 1, 1), "inside sales"),
    (7, "Active", "Voice", D(2025, 3, 2), "Agent"),
    (8, "Active", None, D(2024, 1, 1), "Agent"),
    (9, "Inactive", "Voice", D(2024, 1, 1), "Agent"),
    (10, "Active ", "Voice", D(2024, 1, 1), "Agent"),
]
ROSTER_DDL = "Employee_ID bigint, Employment_Status string, Channel string, Start_Date date, Current_Role string"


def test_roster_headcount_example(spark):
    active = active_front_line(spark.createDataFrame(ROSTER, ROSTER_DDL), D(2025, 3, 1))
    assert sorted(r["Employee_ID"] for r in active.collect()) == [1, 2, 3]
    counts = {(r["Channel"], r["Current_Role"]): r["Total"] for r in headcount(active).collect()}
    assert counts == {("Voice", "Agent"): 1, ("Voice", None): 1, ("Back Office", "Agent"): 1}


def test_calendar_completion_properties(spark):
    rnd = random.Random(7)
    rows = [
        (rnd.choice(["a", "b", None]), D(2025, 1, 1) + dt.timedelta(days=rnd.randrange(30)), float(rnd.randrange(100)))
        for _ in range(200)
    ]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    daily = sum_by(df, ["k", "d"], ["v"])
    full = complete_calendar(daily, ["k"], "d", ["v"], D(2025, 1, 1), D(2025, 1, 30))
    assert full.count() == 3 * 30
    assert full.agg(F.sum("v")).first()[0] == pytest.approx(sum(r[2] for r in rows))
    rnd.shuffle(rows)
    again = complete_calendar(sum_by(spark.createDataFrame(rows, "k string, d date, v double"), ["k", "d"], ["v"]), ["k"], "d", ["v"], D(2025, 1, 1), D(2025, 1, 30))
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


@pytest.mark.parametrize(
    "last,expected",
    [(D(2025, 4, 30), D(2025, 2, 28)), (D(2025, 6, 30), D(2025, 4, 30)), (D(2024, 4, 30), D(2024, 2, 29)), (D(2025, 3, 15), D(2025, 1, 15))],
)
def test_holdout_cutoff(last, expected):
    assert ts.holdout_cutoff(last) == expected


def test_future_frame_counts_from_each_series_end(spark):
    rows = [("a", D(2025, 1, 1), 1.0), ("a", D(2025, 1, 3), 2.0), ("b", D(2025, 1, 2), 3.0)]
    df = spark.createDataFrame(rows, "g string, date date, volume double")
    out = ts.future_frame(df, ["g"], "date", 2, ["volume"])
    fut = sorted((r["g"], r["date"]) for r in out.where("is_future").collect())
    assert fut == [("a", D(2025, 1, 4)), ("a", D(2025, 1, 5)), ("b", D(2025, 1, 3)), ("b", D(2025, 1, 4))]
    assert ts.future_frame(df, ["g"], "date", 0, ["volume"]).where("is_future").count() == 0


def test_leak_free_smoothing_keeps_holdout_out_of_training(spark):
    from staffcast.plans.volume_series import smoothed

    days = [D(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(6)]
    base = [("g", d, float(10 * (i + 1))) for i, d in enumerate(days)]
    spiked = base[:4] + [("g", days[4], 1000.0), ("g", days[5], 1000.0)]
    cutoff = days[3]

    def train_values(rows, separate):
        df = spark.createDataFrame(rows, "Staff_group string, date date, volume double")
        out = smoothed(df, separate_after=cutoff if separate else None)
        return [r["weekday_avg"] for r in out.where(F.col("date") <= F.lit(cutoff)).orderBy("date").collect()]

    assert train_values(base, True) == train_values(spiked, True)
    assert train_values(base, False) != train_values(spiked, False)


def test_holiday_factor_null_differs_from_no_match(spark):
    from staffcast.operators.adjust import with_holiday_factor

    days = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 10.0)], "k string, calls double")
    factors = spark.createDataFrame([("a", 0.5), ("b", None)], "K string, Factor double")
    out = with_holiday_factor(days, factors, {"k": "K"}, "calls", "adjusted")
    assert {r["k"]: r["adjusted"] for r in out.collect()} == {"a": 5.0, "b": None, "c": 10.0}


def test_trailing_line_break_is_not_a_number(spark):
    from staffcast.functions.text import is_decimal_digits

    row = spark.createDataFrame([("12", "12\n")], "a string, b string").select(is_decimal_digits(F.col("a")), is_decimal_digits(F.col("b")))
    assert tuple(row.first()) == (True, False)
