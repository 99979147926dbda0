"""The daily extract as change logs that export files are merged into, newest export winning.

Each folder of logs below ``root`` (on shared storage) has

* ``intervals/``  rows per queue, agent and interval, partitioned by day
* ``queue_days/`` adjusted calls per queue and day, with the number of the merge
* ``extract/``    adjusted calls per organisation group and day, with the number of the merge
* ``files/``      names and write times of the export files already merged

A merge only adds: its own rows, and new totals for the queues, groups and days that they touch.
Readers take the newest row of each key, so a late row costs a few small files, not its day or
the extract. Keeping the newest interval by (write time, adjusted value) is commutative and
idempotent, so files may be merged in any order, and merging a file twice changes nothing.
``compact`` drops outdated rows now and then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.dates import calendar_date
from staffcast.functions.numeric import adjusted_offered_raw
from staffcast.operators.conform import ADJUSTED, INTERACTION_DATE
from staffcast.operators.hierarchy import HIERARCHY, attach_hierarchy
from staffcast.operators.rollups import complete_calendar, date_bounds, sum_by
from staffcast.plans.queue_daily import daily_volume_table
from staffcast.session import stored
from staffcast.sources.tables import read_if_exists
from staffcast.sources.versions import Versions

INTERVAL_KEY = ("queue", "agent_id", "startinterval")
_TOTAL = f"{INTERACTION_DATE} date, {ADJUSTED} double, merge int"
#: Columns of each log.
LOGS = {
    "intervals": "queue string, agent_id bigint, startinterval timestamp_ntz, file_modified_at timestamp, "
    f"{ADJUSTED} double, {INTERACTION_DATE} date",
    "files": "source_file string, file_modified_at timestamp",
    "queue_days": f"queue string, {_TOTAL}",
    "extract": f"{', '.join(f'{c} string' for c in HIERARCHY)}, {_TOTAL}",
}


def interval_rows(exports: DataFrame) -> DataFrame:
    """Export rows with an interval, their day and adjusted offered calls (NULL counts as 0)."""
    adjusted = adjusted_offered_raw()
    return exports.where(F.col("startinterval").isNotNull()).select(
        *INTERVAL_KEY,
        calendar_date(F.col("startinterval")).alias(INTERACTION_DATE),
        "file_modified_at",
        adjusted.alias(ADJUSTED),
    )


def newest_per_interval(rows: DataFrame) -> DataFrame:
    """One row per queue, agent (NULL equal to NULL) and interval: the latest write, then the largest value.

    A max over (write time, value) structs is a plain aggregate, combined on
    the map side, so restated intervals need no sort.
    """
    best = rows.groupBy(*INTERVAL_KEY, INTERACTION_DATE).agg(F.max(F.struct("file_modified_at", ADJUSTED)).alias("_b"))
    return best.select(*INTERVAL_KEY, INTERACTION_DATE, "_b.file_modified_at", F.col(f"_b.{ADJUSTED}").alias(ADJUSTED))


def daily_extract_from_intervals(latest: DataFrame, directory: DataFrame) -> DataFrame:
    """The gap-free daily extract from the newest interval rows (or from per-queue day sums)."""
    return daily_volume_table(latest.select("queue", INTERACTION_DATE, ADJUSTED), directory)


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest merge for each key, from a log of totals."""
    best = rows.groupBy(*keys).agg(F.max(F.struct("merge", ADJUSTED)).alias("_b"))
    return best.select(*keys, F.col(f"_b.{ADJUSTED}").alias(ADJUSTED))


class DailyExtractStore:
    """A daily extract kept as change logs under ``root``; one job merges or compacts at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = Versions(spark, self.root)

    def _base(self) -> str:
        """The folder of the current logs: the one announced by the last compaction."""
        return self.versions.current() or f"{self.root}/first"

    def _log(self, name: str, base: str | None = None) -> DataFrame:
        found = read_if_exists(self.spark, f"{base or self._base()}/{name}", LOGS[name])
        return self.spark.createDataFrame([], LOGS[name]) if found is None else found

    def extract(self) -> DataFrame:
        """The gap-free extract: the newest total of each group and day, 0 where a group had none."""
        base = self._base()
        lo, hi = date_bounds(self._log("queue_days", base), INTERACTION_DATE)
        totals = newest(self._log("extract", base), [*HIERARCHY, INTERACTION_DATE])
        dense = complete_calendar(totals, HIERARCHY, INTERACTION_DATE, [ADJUSTED], lo, hi)
        return dense.select(INTERACTION_DATE, *HIERARCHY, F.lit("Voice").alias("channel"), ADJUSTED)

    def merge(self, exports: DataFrame, directory: DataFrame) -> bool:
        """Merge export rows whose files are not yet merged; return False when there was nothing new."""
        base = self._base()
        exports = exports.join(self._log("files", base), ["source_file", "file_modified_at"], "left_anti")
        new_files = stored(exports.select("source_file", "file_modified_at").distinct(), "new-files")
        if new_files.isEmpty():
            return False
        fresh = stored(newest_per_interval(interval_rows(exports)), "new-intervals")
        days = [r[0] for r in fresh.select(INTERACTION_DATE).distinct().collect()]
        if days:  # files of footers alone change nothing
            self._append_days(base, fresh, F.col(INTERACTION_DATE).isin(days), directory)
        # Last, so that a merge that was stopped half-way is done again.
        new_files.write.mode("append").parquet(f"{base}/files")
        return True

    def _append_days(self, base: str, fresh: DataFrame, touched: F.Column, directory: DataFrame) -> None:
        """Log new intervals, then the totals of each queue and day, and each group and day, that they touch."""
        by_day = fresh.repartitionByRange(INTERACTION_DATE, "queue")
        by_day.write.mode("append").partitionBy(INTERACTION_DATE).parquet(f"{base}/intervals")
        known = self._log("queue_days", base)
        merge = 1 + (known.agg(F.max("merge")).first()[0] or 0)
        number = F.lit(merge).alias("merge")

        queue_days = fresh.select("queue", INTERACTION_DATE).distinct()
        latest = newest_per_interval(
            self._log("intervals", base).where(touched).join(queue_days, ["queue", INTERACTION_DATE], "left_semi")
        )
        sums = latest.groupBy("queue", INTERACTION_DATE).agg(F.sum(ADJUSTED).alias(ADJUSTED))
        sums = stored(sums.select("queue", INTERACTION_DATE, ADJUSTED, number), "queue-days")
        sums.write.mode("append").parquet(f"{base}/queue_days")

        current = newest(known.where(touched).unionByName(sums), ["queue", INTERACTION_DATE])
        totals = sum_by(attach_hierarchy(current, directory, "Voice"), [*HIERARCHY, INTERACTION_DATE], [ADJUSTED])
        totals = totals.where("continent is not null").select(*HIERARCHY, INTERACTION_DATE, ADJUSTED, number)
        totals.write.mode("append").parquet(f"{base}/extract")

    def compact(self) -> None:
        """Rewrite the logs without outdated rows and in few files, then switch to them.

        The logs before stay where they are, for readers that still use them.
        """
        base, folder = self._base(), self.versions.new_folder()
        current = {
            "intervals": newest_per_interval(self._log("intervals", base)),
            "files": self._log("files", base).distinct(),
            "queue_days": newest(self._log("queue_days", base), ["queue", INTERACTION_DATE]),
            "extract": newest(self._log("extract", base), [*HIERARCHY, INTERACTION_DATE]),
        }
        for name, rows in current.items():
            if "merge" in LOGS[name]:
                rows = rows.withColumn("merge", F.lit(1))
            if name == "files":
                rows.write.parquet(f"{folder}/{name}")
                continue
            writer = rows.repartitionByRange(INTERACTION_DATE).write
            (writer.partitionBy(INTERACTION_DATE) if name == "intervals" else writer).parquet(f"{folder}/{name}")
        self.versions.announce(folder)
