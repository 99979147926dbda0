"""Raw agent-queue exports -> daily adjusted offered calls per organisation group.

The chain is: conform each export row (rename by the column mapping, keep the
active columns, coerce metrics, derive the interaction date and the adjusted
offered calls), pre-aggregate per queue and day, attach the organisation
hierarchy of the voice queue directory, sum per group and day, then fill the
calendar so every group has a row for every day of the global date range.

Pre-aggregating per queue and day before the join shrinks the half-hourly,
per-agent rows to one row per queue and day on the map side, so the join and
the group-by see a small table even when one queue carries a large share of
all traffic.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.dates import calendar_date, weekday_name
from staffcast.functions.numeric import parse_decimal_text, percent_text_to_number
from staffcast.operators.conform import (
    ADJUSTED,
    INCOMING,
    HANDLED,
    INTERACTION_DATE,
    ColumnMapping,
    conform_exports,
    numeric_columns,
)
from staffcast.operators.adjust import with_holiday_factor
from staffcast.operators.columns import sort_hierarchy
from staffcast.operators.hierarchy import HIERARCHY, attach_hierarchy
from staffcast.operators.rollups import complete_calendar, date_bounds, sum_by
from staffcast.operators.timeseries import prior_year_lags
from staffcast.session import shared_dir, stored
from staffcast.sources.tables import read_table
from staffcast.sources.versions import Versions

DAILY_EXTRACT_COLUMNS = (INTERACTION_DATE, *HIERARCHY, "channel", ADJUSTED)


# ---------------------------------------------------------------------------
# Library functions over DataFrames


def sparse_rollup(conformed: DataFrame, directory: DataFrame) -> DataFrame:
    """Sum every numeric metric per hierarchy group and day, before calendar filling.

    Leading measures are adjusted, incoming, handled and abandoned calls, then
    the other metrics in their conformed order. Percent and time metrics are
    summed like counts, as the daily workbook has always done.
    """
    measures = numeric_columns(conformed)
    lead = [c for c in (ADJUSTED, INCOMING, HANDLED, "calls_abandoned") if c in measures]
    ordered = lead + [c for c in measures if c not in lead]
    per_queue = sum_by(conformed, ["queue", INTERACTION_DATE], ordered)
    return sum_by(attach_hierarchy(per_queue, directory), [*HIERARCHY, INTERACTION_DATE], ordered)


def daily_volume_table(conformed: DataFrame, directory: DataFrame, channel: str = "Voice") -> DataFrame:
    """The gap-free daily table: one row per mapped group and every day of the global range.

    The range runs over all export dates, unmapped queues included; groups
    with a NULL continent are dropped only after the range is fixed.
    """
    per_queue = sum_by(conformed, ["queue", INTERACTION_DATE], [ADJUSTED])
    lo, hi = date_bounds(conformed, INTERACTION_DATE)
    sparse = sum_by(attach_hierarchy(per_queue, directory, channel), [*HIERARCHY, INTERACTION_DATE], [ADJUSTED])
    mapped = sparse.where(F.col("continent").isNotNull())
    dense = complete_calendar(mapped, HIERARCHY, INTERACTION_DATE, [ADJUSTED], lo, hi)
    return dense.select(INTERACTION_DATE, *HIERARCHY, F.lit(channel).alias("channel"), ADJUSTED)


def queue_days(conformed: DataFrame) -> DataFrame:
    """Adjusted calls per queue and day as a stored table, so that the exports are read only once."""
    return stored(sum_by(conformed, ["queue", INTERACTION_DATE], [ADJUSTED]), "queue-days")


def write_daily_extract(daily: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the seven-column daily extract, replacing the previous one at ``path``.

    Rows are ordered by hierarchy and day (NULLs last), the order planners read
    it in; the table is one row per group and day, so the sort stays small.
    """
    ordered = sort_hierarchy(daily.select(*DAILY_EXTRACT_COLUMNS), [*HIERARCHY, INTERACTION_DATE])
    ordered.write.mode("overwrite").format(fmt).option("header", True).save(path)


def daily_service_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level, handle time and abandonment per group and day, each weighted by its contacts.

    Service level counts by incoming contacts and handle time by handled ones; rows whose
    value is no number, or whose weight is missing or not above 0, are left out of the mean.
    Sums are taken per queue and day before the hierarchy is joined.
    """
    exports = read_table(spark, data_dir, "queue_exports").where(F.col("startinterval").isNotNull())
    incoming, handled, abandoned = (
        F.col(c) for c in ("contacts_incoming", "contacts_handled_incoming", "contacts_abandoned")
    )
    parts = {"calls": F.coalesce(incoming, F.lit(0.0))}
    for name, value, weight in (
        ("level", percent_text_to_number(F.col("service_level_60_seconds")), incoming),
        ("time", parse_decimal_text(F.col("average_handle_time")), handled),
    ):
        counts = value.isNotNull() & (weight > 0)
        parts |= {f"{name}_sum": F.when(counts, value * weight), f"{name}_weight": F.when(counts, weight)}
    both = incoming.isNotNull() & abandoned.isNotNull()
    parts |= {"left_sum": F.when(both, abandoned), "left_weight": F.when(both, incoming)}
    rows = exports.select("queue", calendar_date(F.col("startinterval")).alias(INTERACTION_DATE), *[c.alias(k) for k, c in parts.items()])
    per_queue = rows.groupBy("queue", INTERACTION_DATE).agg(*[F.sum(c).alias(c) for c in parts])
    groups = attach_hierarchy(per_queue, read_table(spark, data_dir, "queue_directory"))
    sums = groups.groupBy(*HIERARCHY, INTERACTION_DATE).agg(*[F.sum(c).alias(c) for c in parts])
    return sums.select(
        *HIERARCHY,
        INTERACTION_DATE,
        "calls",
        *[
            F.try_divide(f"{part}_sum", f"{part}_weight").alias(name)
            for part, name in (("level", "service_level"), ("time", "handle_time"), ("left", "abandonment_rate"))
        ],
    )


def monthly_group_totals(daily: DataFrame, keys: tuple[str, ...] = ("continent", "country", "brand")) -> DataFrame:
    """Calls per group, year and month, and the number of distinct days with a row."""
    per_day = sum_by(daily, [*keys, INTERACTION_DATE], [ADJUSTED])
    return per_day.groupBy(
        *keys,
        F.year(INTERACTION_DATE).alias("year"),
        F.month(INTERACTION_DATE).alias("month"),
    ).agg(
        F.coalesce(F.sum(ADJUSTED), F.lit(0.0)).alias("calls"),
        F.count(INTERACTION_DATE).alias("days"),
    )


def apply_holiday_factors(daily: DataFrame, factors: DataFrame) -> DataFrame:
    """Multiply each day's calls by the holiday factor of its continent, country and day.

    A day with two factor rows appears twice, which the conflict report flags
    before this is used.
    """
    keys = {"continent": "Continent", "country": "Country", INTERACTION_DATE: "Date"}
    out = with_holiday_factor(daily, factors, keys, ADJUSTED, "adjusted")
    return out.select(*HIERARCHY, INTERACTION_DATE, ADJUSTED, "factor", "adjusted")


def opening_hours(dates: DataFrame, date_col: str = INTERACTION_DATE) -> DataFrame:
    """Opening and closing time per day: weekdays 07:00-20:00, Saturday 07:00-18:00, Sunday closed."""
    wd = F.dayofweek(date_col)
    weekday = wd.between(2, 6)
    return dates.select(
        date_col,
        weekday_name(F.col(date_col)).alias("weekday"),
        F.when(weekday | (wd == 7), F.lit("07:00:00")).alias("open"),
        F.when(weekday, F.lit("20:00:00")).when(wd == 7, F.lit("18:00:00")).alias("close"),
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder


def load_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "queue_exports")
    mapping = ColumnMapping.from_table(read_table(spark, data_dir, "column_map", ["original", "new", "active"]))
    return conform_exports(raw, mapping)


def conform_queue_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw export row as a typed row with mapped names, numeric metrics and adjusted calls."""
    return load_conformed(spark, data_dir)


def daily_rollup_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric metric summed per hierarchy group and day, before calendar filling."""
    return sparse_rollup(load_conformed(spark, data_dir), read_table(spark, data_dir, "queue_directory"))


def load_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free daily table of adjusted offered calls, as the jobs below use it."""
    return daily_volume_table(load_conformed(spark, data_dir), read_table(spark, data_dir, "queue_directory"))


def _publish(spark: SparkSession, data_dir: str, daily: DataFrame) -> DataFrame:
    """Make ``daily`` the current extract of ``data_dir`` in the shared folder, in place of the one before."""
    folder = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    extracts = Versions(spark, f"{shared_dir(spark)}/daily-extract/{folder}")
    return extracts.replace(sort_hierarchy(daily.select(*DAILY_EXTRACT_COLUMNS), [*HIERARCHY, INTERACTION_DATE]))


def queue_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the gap-free daily extract of ``data_dir`` in the shared folder, and return it.

    It has the adjusted offered calls per continent, country, brand and category.
    """
    per_queue = queue_days(load_conformed(spark, data_dir))
    return _publish(spark, data_dir, daily_volume_table(per_queue, read_table(spark, data_dir, "queue_directory")))


def queue_daily_volume_from_exports(spark: SparkSession, export_folder: str, data_dir: str) -> DataFrame:
    """``queue_daily_volume`` from a folder of raw CSV exports; ``data_dir`` has the mapping and the directory."""
    mapping = read_table(spark, data_dir, "column_map", ["original", "new", "active"])
    directory = read_table(spark, data_dir, "queue_directory")
    return _publish(spark, export_folder, daily_extract_from_folder(spark, export_folder, mapping, directory))


def queue_series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day with traffic and the number of such days, per hierarchy group."""
    sparse = daily_rollup_sparse(spark, data_dir)
    return sparse.groupBy(*HIERARCHY).agg(
        F.min(INTERACTION_DATE).alias("first_date"),
        F.max(INTERACTION_DATE).alias("last_date"),
        F.count_distinct(INTERACTION_DATE).alias("days"),
    )


def daily_total_excluding_brand(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 1, 1), excluded_brand: str = "Retention"
) -> DataFrame:
    """Adjusted offered calls per day from ``start``, leaving out one brand (compared exactly)."""
    daily = load_daily_volume(spark, data_dir)
    kept = daily.where((F.col(INTERACTION_DATE) >= F.lit(start)) & (F.col("brand") != F.lit(excluded_brand)))
    return kept.groupBy(INTERACTION_DATE).agg(F.sum(ADJUSTED).alias("volume"))


def queue_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted offered calls per continent, country, brand, year and month of the daily table."""
    return monthly_group_totals(load_daily_volume(spark, data_dir))


def holiday_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls multiplied by the holiday factor of their continent, country and day."""
    return apply_holiday_factors(load_daily_volume(spark, data_dir), read_table(spark, data_dir, "holiday_factors"))


def operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and closing time of each day of the daily table."""
    dates = load_daily_volume(spark, data_dir).select(INTERACTION_DATE).distinct()
    return opening_hours(dates)


def queue_prior_year_comparison(
    spark: SparkSession, data_dir: str, run_year: int = 2025, depth: int = 7
) -> DataFrame:
    """Each brand's daily calls beside the same weekday in each of ``depth`` earlier years."""
    keys = ["continent", "country", "brand"]
    per_brand = sum_by(load_daily_volume(spark, data_dir), [*keys, INTERACTION_DATE], [ADJUSTED]).withColumnRenamed(
        ADJUSTED, "volume"
    )
    return prior_year_lags(
        per_brand,
        keys,
        INTERACTION_DATE,
        "volume",
        list(range(1, depth + 1)),
        lambda i: f"lag_volume_{run_year - i}",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), for
# the standard column mapping. Tests compare the jobs above with these.

CONFORMED_EXPORTS_SQL = r"""
WITH typed AS (
  SELECT queue,
         CAST(startinterval AS DATE) AS interaction_date,
         COALESCE(contacts_incoming, 0) AS calls_incoming,
         COALESCE(contacts_handled_incoming, 0) AS calls_handled_inbound,
         COALESCE(contacts_abandoned, 0) AS calls_abandoned,
         COALESCE(contacts_abandoned_in_30_seconds, 0) AS calls_abandoned_30s,
         COALESCE(CASE WHEN regexp_full_match(trim(replace(service_level_60_seconds, '%', '')), '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(trim(replace(service_level_60_seconds, '%', '')) AS DOUBLE) END, 0) AS service_level,
         COALESCE(CASE WHEN regexp_full_match(trim(replace(average_handle_time, '%', '')), '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(trim(replace(average_handle_time, '%', '')) AS DOUBLE) END, 0) AS avg_handle_time,
         COALESCE(average_queue_answer_time, 0) AS avg_queue_answer_time
  FROM queue_exports
)
SELECT *,
       CASE WHEN calls_incoming - calls_abandoned_30s < calls_handled_inbound THEN calls_handled_inbound
            ELSE calls_incoming - calls_abandoned_30s END AS calls_offered_adjusted,
       'Voice' AS channel
FROM typed
"""

VOICE_DIRECTORY_SQL = """
SELECT CAST(queue AS VARCHAR) AS queue, continent, country, brand, category
FROM queue_directory WHERE channel = 'Voice'
"""

SPARSE_ROLLUP_SQL = f"""
WITH c AS ({CONFORMED_EXPORTS_SQL}), d AS ({VOICE_DIRECTORY_SQL})
SELECT d.continent, d.country, d.brand, d.category, c.interaction_date,
       SUM(calls_offered_adjusted) AS calls_offered_adjusted, SUM(calls_incoming) AS calls_incoming,
       SUM(calls_handled_inbound) AS calls_handled_inbound, SUM(calls_abandoned) AS calls_abandoned,
       SUM(calls_abandoned_30s) AS calls_abandoned_30s, SUM(service_level) AS service_level,
       SUM(avg_handle_time) AS avg_handle_time, SUM(avg_queue_answer_time) AS avg_queue_answer_time
FROM c LEFT JOIN d ON c.queue = d.queue
GROUP BY ALL
"""

QUEUE_DAILY_VOLUME_SQL = f"""
WITH s AS ({SPARSE_ROLLUP_SQL}),
bounds AS (SELECT MIN(CAST(startinterval AS DATE)) AS lo, MAX(CAST(startinterval AS DATE)) AS hi FROM queue_exports),
groups AS (SELECT DISTINCT continent, country, brand, category FROM s),
grid AS (
  SELECT g.*, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS interaction_date
  FROM groups g, bounds b
),
dense AS (
  SELECT g.interaction_date, g.continent, g.country, g.brand, g.category,
         COALESCE(s.calls_offered_adjusted, 0) AS calls_offered_adjusted
  FROM grid g LEFT JOIN s
    ON g.continent IS NOT DISTINCT FROM s.continent AND g.country IS NOT DISTINCT FROM s.country
   AND g.brand IS NOT DISTINCT FROM s.brand AND g.category IS NOT DISTINCT FROM s.category
   AND g.interaction_date = s.interaction_date
  UNION ALL
  SELECT interaction_date, continent, country, brand, category, calls_offered_adjusted
  FROM s WHERE interaction_date IS NULL
)
SELECT interaction_date, continent, country, brand, category, 'Voice' AS channel, calls_offered_adjusted
FROM dense WHERE continent IS NOT NULL
"""

QUEUE_SERIES_BOUNDS_SQL = f"""
SELECT continent, country, brand, category, MIN(interaction_date) AS first_date,
       MAX(interaction_date) AS last_date, COUNT(DISTINCT interaction_date) AS days
FROM ({SPARSE_ROLLUP_SQL}) GROUP BY ALL
"""

DAILY_TOTAL_EXCLUDING_BRAND_SQL = f"""
SELECT interaction_date, SUM(calls_offered_adjusted) AS volume
FROM ({QUEUE_DAILY_VOLUME_SQL})
WHERE interaction_date >= DATE '2025-01-01' AND brand <> 'Retention'
GROUP BY 1
"""

QUEUE_MONTHLY_TOTALS_SQL = f"""
SELECT continent, country, brand, CAST(year(interaction_date) AS INTEGER) AS year,
       CAST(month(interaction_date) AS INTEGER) AS month,
       SUM(calls_offered_adjusted) AS calls, COUNT(DISTINCT interaction_date) AS days
FROM ({QUEUE_DAILY_VOLUME_SQL}) GROUP BY ALL
"""

HOLIDAY_ADJUSTMENT_SQL = f"""
SELECT q.continent, q.country, q.brand, q.category, q.interaction_date, q.calls_offered_adjusted,
       h.Factor AS factor,
       CASE WHEN h.found THEN q.calls_offered_adjusted * h.Factor ELSE q.calls_offered_adjusted END AS adjusted
FROM ({QUEUE_DAILY_VOLUME_SQL}) q
LEFT JOIN (SELECT *, TRUE AS found FROM holiday_factors) h
  ON q.continent IS NOT DISTINCT FROM h.Continent AND q.country IS NOT DISTINCT FROM h.Country
 AND q.interaction_date IS NOT DISTINCT FROM h.Date
"""

OPERATING_HOURS_SQL = f"""
SELECT interaction_date, strftime(interaction_date, '%A') AS weekday,
       CASE WHEN dayofweek(interaction_date) BETWEEN 1 AND 6 THEN '07:00:00' END AS open,
       CASE WHEN dayofweek(interaction_date) BETWEEN 1 AND 5 THEN '20:00:00'
            WHEN dayofweek(interaction_date) = 6 THEN '18:00:00' END AS close
FROM (SELECT DISTINCT interaction_date FROM ({QUEUE_DAILY_VOLUME_SQL}))
"""

QUEUE_PRIOR_YEAR_COMPARISON_SQL = f"""
WITH v AS (
  SELECT continent, country, brand, interaction_date, SUM(calls_offered_adjusted) AS volume
  FROM ({QUEUE_DAILY_VOLUME_SQL}) GROUP BY ALL
),
a AS (
  SELECT v.*, CAST(y AS INTEGER) AS years_back,
         CASE WHEN day(CAST(interaction_date - to_years(CAST(y AS INTEGER)) AS DATE)) = day(interaction_date)
              THEN CAST(interaction_date - to_years(CAST(y AS INTEGER)) AS DATE) END AS base
  FROM v, range(1, 8) t(y)
),
l AS (
  SELECT a.continent, a.country, a.brand, a.interaction_date, a.volume, a.years_back, p.volume AS lag
  FROM a LEFT JOIN v p
    ON p.continent IS NOT DISTINCT FROM a.continent AND p.country IS NOT DISTINCT FROM a.country
   AND p.brand IS NOT DISTINCT FROM a.brand
   AND p.interaction_date = CAST(a.base + CAST(((dayofweek(a.interaction_date) - dayofweek(a.base)) % 7 + 7) % 7 AS INTEGER) AS DATE)
),
w AS (
  SELECT continent, country, brand, interaction_date, ANY_VALUE(volume) AS volume,
         MAX(lag) FILTER (WHERE years_back = 1) AS l1, MAX(lag) FILTER (WHERE years_back = 2) AS l2,
         MAX(lag) FILTER (WHERE years_back = 3) AS l3, MAX(lag) FILTER (WHERE years_back = 4) AS l4,
         MAX(lag) FILTER (WHERE years_back = 5) AS l5, MAX(lag) FILTER (WHERE years_back = 6) AS l6,
         MAX(lag) FILTER (WHERE years_back = 7) AS l7
  FROM l GROUP BY ALL
)
SELECT continent, country, brand, interaction_date, volume,
  COALESCE(l1, LAG(l1) OVER o) AS lag_volume_2024, COALESCE(l2, LAG(l2) OVER o) AS lag_volume_2023,
  COALESCE(l3, LAG(l3) OVER o) AS lag_volume_2022, COALESCE(l4, LAG(l4) OVER o) AS lag_volume_2021,
  COALESCE(l5, LAG(l5) OVER o) AS lag_volume_2020, COALESCE(l6, LAG(l6) OVER o) AS lag_volume_2019,
  COALESCE(l7, LAG(l7) OVER o) AS lag_volume_2018
FROM w WINDOW o AS (PARTITION BY continent, country, brand ORDER BY interaction_date)
"""


def daily_extract_from_folder(
    spark: SparkSession,
    export_folder: str,
    mapping: DataFrame,
    directory: DataFrame,
    output_path: str | None = None,
) -> DataFrame:
    """The daily load from a folder of raw CSV exports.

    Every ``.csv`` file is read with its own header and tagged with its file
    name; headers are renamed by ``mapping`` and only active columns are kept
    (a missing active column fails the load); the gap-free daily table is
    built and, with ``output_path``, its seven columns replace the previous extract.
    """
    from staffcast.sources.csv_folder import scan_csv_folder
    from staffcast.sources.exports import EXPORT_SCHEMA

    raw = scan_csv_folder(spark, export_folder, EXPORT_SCHEMA)
    daily = daily_volume_table(queue_days(conform_exports(raw, ColumnMapping.from_table(mapping))), directory)
    if output_path is not None:
        write_daily_extract(daily, output_path)
    return daily

DAILY_SERVICE_QUALITY_SQL = f"""
WITH e AS (
  SELECT queue, CAST(startinterval AS DATE) AS interaction_date, contacts_incoming AS n, contacts_abandoned AS gone,
         contacts_handled_incoming AS handled,
         CASE WHEN regexp_full_match(trim(replace(service_level_60_seconds, '%', '')), '[+-]?[0-9]+([.][0-9]+)?')
              THEN CAST(trim(replace(service_level_60_seconds, '%', '')) AS DOUBLE) END AS level,
         CASE WHEN regexp_full_match(trim(average_handle_time), '[+-]?[0-9]+([.][0-9]+)?')
              THEN CAST(trim(average_handle_time) AS DOUBLE) END AS took
  FROM queue_exports WHERE startinterval IS NOT NULL
), d AS ({VOICE_DIRECTORY_SQL})
SELECT d.continent, d.country, d.brand, d.category, e.interaction_date, SUM(COALESCE(n, 0)) AS calls,
       SUM(level * n) FILTER (WHERE n > 0) / SUM(n) FILTER (WHERE n > 0 AND level IS NOT NULL) AS service_level,
       SUM(took * handled) FILTER (WHERE handled > 0) / SUM(handled) FILTER (WHERE handled > 0 AND took IS NOT NULL) AS handle_time,
       SUM(gone) FILTER (WHERE n IS NOT NULL) / NULLIF(SUM(n) FILTER (WHERE gone IS NOT NULL), 0) AS abandonment_rate
FROM e LEFT JOIN d ON e.queue = d.queue
GROUP BY ALL
"""
