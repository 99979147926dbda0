"""Small projections used when shaping report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column name in lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def with_constants(df: DataFrame, **values) -> DataFrame:
    """Add (or replace) columns holding one constant each, such as a channel or country label."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def sort_hierarchy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on ``keys`` with NULLs last (Spark's default puts them first)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
