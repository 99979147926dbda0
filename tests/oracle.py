"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = (
    "queue_exports",
    "column_map",
    "queue_directory",
    "employee_roster",
    "staff_volume",
    "uplift_rules",
    "holiday_factors",
    "country_units",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        else:
            out.append((1, str(v)))
    return out


def rows_equal(a, b, rel=1e-7, abs_tol=1e-6) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            if not (x is None and y is None):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, data_dir: str, sql: str, check_columns: bool = True) -> int:
    """Assert that ``spark_df`` and ``sql`` give the same multiset of rows; return the row count."""
    con = duck(data_dir)
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if check_columns:
        assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} from SQL"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert rows_equal(g, e), f"mismatch: spark {g} vs sql {e}"
    return len(got)
