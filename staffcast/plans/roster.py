"""Roster jobs: active staff, headcount, duplicate roster rows and agents missing from the roster."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators.roster import active_front_line, headcount
from staffcast.sources.tables import read_table

AS_OF = dt.date(2025, 6, 30)


def active_roster(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Roster rows that headcount counts, with each person's primary channel."""
    roster = read_table(spark, data_dir, "employee_roster")
    return active_front_line(roster, as_of).select("Employee_ID", "Channel", "Current_Role", "Start_Date")


def roster_headcount(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active, already-started front-line staff per primary channel and role."""
    return headcount(active_front_line(read_table(spark, data_dir, "employee_roster"), as_of))


def roster_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees on more than one roster row, and whether those rows disagree.

    Distinct rows are found by grouping on every column (NULL equal to NULL),
    then counted per employee: two aggregations, no distinct aggregate.
    """
    roster = read_table(spark, data_dir, "employee_roster")
    distinct_rows = roster.groupBy(*roster.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("Employee_ID").agg(
        F.sum("_n").alias("rows"), (F.count(F.lit(1)) > 1).alias("conflicting")
    )
    return per_id.where(F.col("rows") >= 2).select("Employee_ID", F.col("rows").cast("bigint"), "conflicting")


def unknown_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents in the exports who are missing from the roster, with the work they handled.

    Export rows are first reduced to one row per agent (partial aggregation on
    the map side), so the anti-join against the roster sees one row per agent.
    """
    exports = read_table(spark, data_dir, "queue_exports")
    per_agent = (
        exports.where(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("contacts_handled_incoming"), F.lit(0.0)).alias("handled"),
            F.min("startinterval").alias("first_interval"),
            F.max("startinterval").alias("last_interval"),
        )
    )
    ids = read_table(spark, data_dir, "employee_roster").select(F.col("Employee_ID").alias("agent_id")).distinct()
    return per_agent.join(ids, "agent_id", "left_anti")


ACTIVE_ROSTER_SQL = """
SELECT Employee_ID, split_part(Channel, ',', 1) AS Channel, Current_Role, Start_Date
FROM employee_roster
WHERE Employment_Status = 'Active' AND Channel IS NOT NULL AND Channel <> 'Back Office'
  AND Start_Date IS NOT NULL AND Start_Date <= DATE '2025-06-30'
  AND NOT COALESCE(regexp_matches(lower(Current_Role), 'vp|manager|director|sales'), false)
"""

ROSTER_HEADCOUNT_SQL = f"""
SELECT Channel, Current_Role, COUNT(*) AS Total FROM ({ACTIVE_ROSTER_SQL}) GROUP BY ALL
"""

ROSTER_DUPLICATES_SQL = """
SELECT Employee_ID, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM employee_roster r2 WHERE r2.Employee_ID = r.Employee_ID)) > 1 AS conflicting
FROM employee_roster r GROUP BY Employee_ID HAVING COUNT(*) >= 2
"""

UNKNOWN_AGENTS_SQL = """
SELECT agent_id, COUNT(*) AS rows, COALESCE(SUM(contacts_handled_incoming), 0) AS handled,
       MIN(startinterval) AS first_interval, MAX(startinterval) AS last_interval
FROM queue_exports
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT Employee_ID FROM employee_roster WHERE Employee_ID IS NOT NULL)
GROUP BY agent_id
"""
