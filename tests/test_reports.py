"""Reports without a unique answer or with side outputs, checked against brute force."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from staffcast.plans import audits
from tests.oracle import duck


def test_interval_percentiles_within_rank_tolerance(spark, sf001):
    got = {r["queue"]: r for r in audits.interval_peak_percentiles(spark, sf001).collect()}
    totals = duck(sf001).execute(
        """SELECT queue, list(total ORDER BY total) FROM (
             SELECT queue, startinterval, COALESCE(SUM(contacts_incoming), 0) AS total
             FROM queue_exports WHERE startinterval IS NOT NULL GROUP BY ALL) GROUP BY queue"""
    ).fetchall()
    assert set(got) == {q for q, _ in totals}
    for queue, values in totals:
        n = len(values)
        row = got[queue]
        assert row["intervals"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(p * n)
            value = row[col]
            assert value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_quarantine_keeps_clean_rows_unchanged(spark, sf001, scratch_dir):
    exports = spark.read.parquet(os.path.join(sf001, "queue_exports.parquet"))
    clean, bad = audits.split_valid(exports)
    assert clean.columns == exports.columns
    assert clean.count() + bad.count() == exports.count()
    passed_on, stored = audits.write_validated(exports, os.path.join(scratch_dir, "validated"))
    assert stored.count() == bad.count()
    assert passed_on.schema == exports.schema
    assert passed_on.exceptAll(clean).count() == clean.exceptAll(passed_on).count() == 0
    counts = {(r["source_file"], r["reason"]): r["bad_rows"] for r in audits.export_validation(spark, sf001).collect()}
    again = stored.groupBy("source_file", "reason").count().collect()
    assert {(r["source_file"], r["reason"]): r["count"] for r in again} == counts
    assert clean.where(F.col("startinterval").isNull()).count() == 0
