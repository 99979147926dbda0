"""Monthly forecast snapshots: one partition per channel and month that a rerun replaces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_DAY = 15


def snapshot_label(as_of: dt.date) -> str:
    """``YYYY-MM-15`` for the month of ``as_of``: every run in a month shares one label."""
    return f"{as_of:%Y-%m}-{SNAPSHOT_DAY:02d}"


def publish_snapshot(df: DataFrame, root: str, as_of: dt.date, channel_col: str = "channel") -> str:
    """Write ``df`` below ``root`` partitioned by channel and snapshot; return the snapshot label.

    Dynamic partition overwrite replaces only this month's partitions of the
    channels present in ``df``; other months and channels are left alone.
    """
    label = snapshot_label(as_of)
    (
        df.withColumn("snapshot", F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(channel_col, "snapshot")
        .parquet(root)
    )
    return label


def read_snapshot(spark: SparkSession, root: str, label: str, channel: str | None = None) -> DataFrame:
    df = spark.read.parquet(root).where(F.col("snapshot") == F.lit(label))
    return df if channel is None else df.where(F.col("channel") == F.lit(channel))
