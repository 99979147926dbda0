"""Data-quality reports over the raw exports and control tables.

Each report finds one kind of problem that would distort the daily tables:
unmapped or doubly mapped queues, footer and late rows, restated intervals,
malformed values, mapping rows that would break a load, and conflicting
holiday factors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.dates import calendar_date, utc_calendar_date
from staffcast.functions.text import is_decimal_digits
from staffcast.operators.hierarchy import voice_directory
from staffcast.session import scratch_path
from staffcast.sources.tables import read_table

COUNT_COLUMNS = (
    "contacts_incoming",
    "contacts_handled_incoming",
    "contacts_abandoned",
    "contacts_abandoned_in_30_seconds",
    "contacts_transferred_out",
)

# Reasons a raw export row is quarantined, in the order they are tested.
REJECT_REASONS = ("no_interval", "bad_queue", "no_incoming", "negative_count", "bad_percent")


def _per_queue_traffic(exports: DataFrame) -> DataFrame:
    return exports.groupBy("queue").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("contacts_incoming"), F.lit(0.0)).alias("incoming"),
        F.min("startinterval").alias("first_interval"),
        F.max("startinterval").alias("last_interval"),
    )


def unmapped_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export queue texts that match no voice queue of the directory, with their traffic."""
    exports = read_table(spark, data_dir, "queue_exports")
    known = voice_directory(read_table(spark, data_dir, "queue_directory")).select("queue").distinct()
    return _per_queue_traffic(exports).join(known, "queue", "left_anti")


def directory_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queues with several voice rows in the directory, which the roll-up would count more than once."""
    directory = read_table(spark, data_dir, "queue_directory")
    multi = (
        directory.where((F.col("channel") == F.lit("Voice")) & F.col("queue").isNotNull())
        .groupBy("queue")
        .agg(F.count(F.lit(1)).alias("directory_rows"), F.count_distinct("category").alias("categories"))
        .where(F.col("directory_rows") >= 2)
    )
    exports = read_table(spark, data_dir, "queue_exports").groupBy("queue").agg(F.count(F.lit(1)).alias("export_rows"))
    joined = multi.join(exports, multi["queue"].cast("string") == exports["queue"], "left")
    return joined.select(
        multi["queue"], "directory_rows", "categories", F.coalesce(F.col("export_rows"), F.lit(0)).alias("export_rows")
    )


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, footer rows, distinct queues, interval range and write time."""
    exports = read_table(spark, data_dir, "queue_exports")
    return exports.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("startinterval").isNull(), 1)).alias("footer_rows"),
        F.count_distinct("queue").alias("queues"),
        F.min("startinterval").alias("first_interval"),
        F.max("startinterval").alias("last_interval"),
        F.max("file_modified_at").alias("modified_at"),
    )


def late_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and incoming contacts by days between an interval and the writing of its file (UTC)."""
    exports = read_table(spark, data_dir, "queue_exports").where(F.col("startinterval").isNotNull())
    lag = F.datediff(utc_calendar_date(F.col("file_modified_at")), calendar_date(F.col("startinterval")))
    return exports.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("contacts_incoming"), F.lit(0.0)).alias("incoming"),
    )


def restated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-queue intervals exported in several files with different incoming counts.

    Two plain aggregations replace distinct counts (which Spark would run by
    tripling the rows): the first reduces rows per interval and file, the
    second per interval, where the number of files is then a row count and
    "two distinct incoming values" is a min/max and NULL test. Ordering
    structs carry the first and last incoming value: the earliest (latest)
    write time wins, and among rows written at that time the largest non-NULL
    count.
    """
    exports = read_table(spark, data_dir, "queue_exports").where(F.col("startinterval").isNotNull())
    inc = F.col("contacts_incoming")
    key = ["queue", "agent_id", "startinterval"]
    per_file = exports.groupBy(*key, "source_file").agg(
        F.min(inc).alias("_lo"),
        F.max(inc).alias("_hi"),
        F.max(inc.isNull()).alias("_null"),
        F.min(F.struct(F.col("file_modified_at"), inc.isNull(), -inc, inc.alias("v"))).alias("_first"),
        F.max(F.struct(F.col("file_modified_at"), inc.isNotNull(), inc.alias("v"))).alias("_last"),
    )
    per_key = per_file.groupBy(*key).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
        F.max("_null").alias("_null"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    several_values = (F.col("_lo") < F.col("_hi")) | (F.col("_null") & F.col("_lo").isNotNull())
    return per_key.where((F.col("files") >= 2) & several_values).select(
        *key,
        "files",
        F.col("_first.v").alias("first_incoming"),
        F.col("_last.v").alias("last_incoming"),
    )


def interval_peak_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of half-hourly incoming contacts per queue.

    Percentiles use Spark's mergeable quantile sketch: each task summarises its
    share of a queue and the sketches are merged, so a queue carrying a large
    share of the traffic is not sorted in one task. The rank error is at most
    ``n / accuracy``, and each answer is one of the queue's interval totals.
    """
    exports = read_table(spark, data_dir, "queue_exports").where(F.col("startinterval").isNotNull())
    per_interval = exports.groupBy("queue", "startinterval").agg(
        F.coalesce(F.sum("contacts_incoming"), F.lit(0.0)).alias("total")
    )
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return per_interval.groupBy("queue").agg(F.count(F.lit(1)).alias("intervals"), q.alias("_p")).select(
        "queue", "intervals", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")
    )


def reject_reason(exports: DataFrame) -> Column:
    """The first failed check of a raw export row, or NULL for a clean row."""
    percent = F.col("service_level_60_seconds")
    negative = F.lit(False)
    for c in COUNT_COLUMNS:
        if c in exports.columns:
            negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return (
        F.when(F.col("startinterval").isNull(), F.lit("no_interval"))
        .when(~F.coalesce(is_decimal_digits(F.col("queue")), F.lit(False)), F.lit("bad_queue"))
        .when(F.col("contacts_incoming").isNull(), F.lit("no_incoming"))
        .when(negative, F.lit("negative_count"))
        .when(percent.isNotNull() & ~percent.rlike(r"^[0-9]+(\.[0-9]+)?%\z"), F.lit("bad_percent"))
    )


def split_valid(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, bad rows with a ``reason`` column)."""
    tagged = exports.withColumn("reason", reject_reason(exports))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean, tagged.where(F.col("reason").isNotNull())


def write_validated(exports: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write all rows to ``path`` in one pass, bad ones apart by ``reason``; returns clean and bad rows as written."""
    tagged = exports.withColumn("reason", reject_reason(exports))
    tagged.write.partitionBy("reason").parquet(path)
    written = exports.sparkSession.read.schema(tagged.schema).parquet(path)
    return written.where("reason is null").drop("reason"), written.where("reason is not null")


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and bad export rows to a new table in the shared folder; count the bad ones per file and reason."""
    _, bad = write_validated(read_table(spark, data_dir, "queue_exports"), scratch_path(spark, "validated-exports"))
    return bad.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("bad_rows"))


def column_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mapping row with whether it is active, whether its header exists, and whether it blocks a load."""
    headers = read_table(spark, data_dir, "queue_exports").columns
    mapping = read_table(spark, data_dir, "column_map")
    active = F.coalesce(F.col("active") == F.lit("Yes"), F.lit(False))
    present = F.coalesce(F.col("original").isin(headers), F.lit(False)) | F.coalesce(
        F.col("new") == F.lit("interaction_date"), F.lit(False)
    )
    return mapping.select(
        "original", "new", active.alias("active_flag"), present.alias("present"), (active & ~present).alias("blocking")
    )


def holiday_factor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continent, country and day combinations with more than one holiday factor row."""
    factors = read_table(spark, data_dir, "holiday_factors")
    return (
        factors.groupBy("Continent", "Country", "Date")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("Factor").alias("distinct_factors"),
            F.min("Factor").alias("min_factor"),
            F.max("Factor").alias("max_factor"),
        )
        .where(F.col("entries") >= 2)
    )


UNMAPPED_QUEUES_SQL = """
SELECT queue, COUNT(*) AS rows, COALESCE(SUM(contacts_incoming), 0) AS incoming,
       MIN(startinterval) AS first_interval, MAX(startinterval) AS last_interval
FROM queue_exports e
WHERE NOT EXISTS (SELECT 1 FROM queue_directory d WHERE d.channel = 'Voice' AND CAST(d.queue AS VARCHAR) = e.queue)
GROUP BY queue
"""

DIRECTORY_FANOUT_SQL = """
SELECT d.queue, COUNT(*) AS directory_rows, COUNT(DISTINCT d.category) AS categories,
       (SELECT COUNT(*) FROM queue_exports e WHERE e.queue = CAST(d.queue AS VARCHAR)) AS export_rows
FROM queue_directory d WHERE d.channel = 'Voice' AND d.queue IS NOT NULL
GROUP BY d.queue HAVING COUNT(*) >= 2
"""

ROWS_PER_SOURCE_FILE_SQL = """
SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE startinterval IS NULL) AS footer_rows,
       COUNT(DISTINCT queue) AS queues, MIN(startinterval) AS first_interval, MAX(startinterval) AS last_interval,
       MAX(file_modified_at) AS modified_at
FROM queue_exports GROUP BY source_file
"""

LATE_EXPORT_ROWS_SQL = """
SELECT CAST(CAST(timezone('UTC', file_modified_at) AS DATE) - CAST(startinterval AS DATE) AS INTEGER) AS lag_days,
       COUNT(*) AS rows, COALESCE(SUM(contacts_incoming), 0) AS incoming
FROM queue_exports WHERE startinterval IS NOT NULL GROUP BY 1
"""

RESTATED_INTERVALS_SQL = """
WITH k AS (
  SELECT queue, agent_id, startinterval, contacts_incoming AS inc, file_modified_at AS t, source_file
  FROM queue_exports WHERE startinterval IS NOT NULL
), g AS (
  SELECT queue, agent_id, startinterval, COUNT(DISTINCT source_file) AS files,
         COUNT(DISTINCT inc) + MAX(CASE WHEN inc IS NULL THEN 1 ELSE 0 END) AS vals,
         MIN(t) AS t0, MAX(t) AS t1
  FROM k GROUP BY ALL
)
SELECT g.queue, g.agent_id, g.startinterval, g.files,
       (SELECT MAX(inc) FROM k WHERE k.queue = g.queue AND k.agent_id IS NOT DISTINCT FROM g.agent_id
          AND k.startinterval = g.startinterval AND k.t = g.t0) AS first_incoming,
       (SELECT MAX(inc) FROM k WHERE k.queue = g.queue AND k.agent_id IS NOT DISTINCT FROM g.agent_id
          AND k.startinterval = g.startinterval AND k.t = g.t1) AS last_incoming
FROM g WHERE files >= 2 AND vals >= 2
"""

EXPORT_VALIDATION_SQL = """
WITH r AS (
  SELECT source_file,
         CASE WHEN startinterval IS NULL THEN 'no_interval'
              WHEN NOT COALESCE(regexp_full_match(queue, '[0-9]+'), false) THEN 'bad_queue'
              WHEN contacts_incoming IS NULL THEN 'no_incoming'
              WHEN COALESCE(contacts_incoming < 0, false) OR COALESCE(contacts_handled_incoming < 0, false)
                OR COALESCE(contacts_abandoned < 0, false) OR COALESCE(contacts_abandoned_in_30_seconds < 0, false)
                OR COALESCE(contacts_transferred_out < 0, false) THEN 'negative_count'
              WHEN service_level_60_seconds IS NOT NULL
                AND NOT regexp_full_match(service_level_60_seconds, '[0-9]+(\\.[0-9]+)?%') THEN 'bad_percent'
         END AS reason
  FROM queue_exports
)
SELECT source_file, reason, COUNT(*) AS bad_rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

COLUMN_MAP_AUDIT_SQL = """
WITH h AS (SELECT column_name FROM (DESCRIBE SELECT * FROM queue_exports)),
m AS (
  SELECT original, new, COALESCE(active = 'Yes', false) AS active_flag,
         COALESCE(original IN (SELECT column_name FROM h), false) OR COALESCE(new = 'interaction_date', false) AS present
  FROM column_map
)
SELECT original, new, active_flag, present, active_flag AND NOT present AS blocking FROM m
"""

HOLIDAY_FACTOR_CONFLICTS_SQL = """
SELECT Continent, Country, Date, COUNT(*) AS entries, COUNT(DISTINCT Factor) AS distinct_factors,
       MIN(Factor) AS min_factor, MAX(Factor) AS max_factor
FROM holiday_factors GROUP BY ALL HAVING COUNT(*) >= 2
"""
