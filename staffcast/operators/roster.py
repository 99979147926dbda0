"""Roster rules: who counts as active front-line staff, and their primary channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.functions.text import contains_any_ci, first_piece

# Role words that mark non-front-line staff; matched anywhere, in any letter case.
EXCLUDED_ROLE_WORDS = ("vp", "manager", "director", "sales")


def active_front_line(roster: DataFrame, as_of: dt.date, excluded_channel: str = "Back Office") -> DataFrame:
    """Roster rows counted in headcount on ``as_of``, with ``Channel`` cut to the primary channel.

    Kept: status exactly ``Active``; a channel that is not NULL and not exactly
    ``excluded_channel`` (tested on the whole text, before the cut); a start
    date on or before ``as_of``; a role without an excluded word. A NULL role
    is kept. The primary channel is the text before the first comma, untrimmed.
    """
    kept = roster.where(
        (F.col("Employment_Status") == F.lit("Active"))
        & F.col("Channel").isNotNull()
        & (F.col("Channel") != F.lit(excluded_channel))
        & F.col("Start_Date").isNotNull()
        & (F.col("Start_Date") <= F.lit(as_of))
        & ~contains_any_ci(F.col("Current_Role"), EXCLUDED_ROLE_WORDS)
    )
    return kept.withColumn("Channel", first_piece(F.col("Channel")))


def headcount(active: DataFrame) -> DataFrame:
    """Staff per primary channel and role; a NULL role is its own group."""
    return active.groupBy("Channel", "Current_Role").agg(F.count(F.lit(1)).alias("Total"))
