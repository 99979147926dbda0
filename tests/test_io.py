"""Sources and sinks round-trip through fresh scratch folders."""

from __future__ import annotations

import datetime as dt
import io
import os
import time
import tracemalloc
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffcast.session import cut_lineage, stored
from staffcast.sources.csv_folder import scan_csv_folder
from staffcast.sources.extract_store import DailyExtractStore, daily_extract_from_intervals, interval_rows, newest_per_interval
from staffcast.sources.snapshots import publish_snapshot, read_snapshot, snapshot_label
from staffcast.sources.versions import Versions
from staffcast.sources.workbooks import scan_workbooks, sheet_rows

D = dt.date
TS = dt.datetime


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_folder_matches_columns_by_header_name(spark, scratch_dir):
    # made-up export files with reordered headers, an extra column and awkward names
    _write(os.path.join(scratch_dir, "day 1.csv"), "queue,calls,note\n1,10,x\n2,20,\n")
    _write(os.path.join(scratch_dir, "day+2 (1).csv"), "calls,queue\n30,3\n")
    _write(os.path.join(scratch_dir, "day%3.csv"), "queue,calls\n4,\"40\"\n")
    _write(os.path.join(scratch_dir, "notes.txt"), "queue,calls\n9,90\n")
    _write(os.path.join(scratch_dir, "upper.CSV"), "queue,calls\n8,80\n")
    os.makedirs(os.path.join(scratch_dir, "sub"))
    _write(os.path.join(scratch_dir, "sub", "nested.csv"), "queue,calls\n7,70\n")
    schema = T.StructType(
        [T.StructField("queue", T.StringType()), T.StructField("calls", T.LongType()),
         T.StructField("note", T.StringType()), T.StructField("source_file", T.StringType())]
    )
    rows = sorted(tuple(r) for r in scan_csv_folder(spark, scratch_dir, schema).collect())
    assert rows == [
        ("1", 10, "x", "day 1.csv"),
        ("2", 20, None, "day 1.csv"),
        ("3", 30, None, "day+2 (1).csv"),
        ("4", 40, None, "day%3.csv"),
    ]


def test_versions_replace_each_other_without_overwriting(spark, scratch_dir):
    versions = Versions(spark, scratch_dir)
    assert versions.current() is None
    first, second = versions.replace(spark.range(1)), versions.replace(spark.range(2))
    versions.new_folder()  # never announced
    assert (first.count(), second.count()) == (1, 2)
    assert spark.read.parquet(versions.current()).count() == 2


def test_csv_lines_are_read_by_their_own_header(spark, scratch_dir):
    # made-up files: byte order mark, quotes, line breaks in fields, blank lines, a glued-on second part
    _write(os.path.join(scratch_dir, "a.csv"), '\ufeffqueue,note\r\n1,"x, ""y"""\r\n\r\nqueue,note\r\n2,\r\n')
    _write(os.path.join(scratch_dir, "b.csv"), 'note,queue\n"two\nlines",3\n')
    _write(os.path.join(scratch_dir, "empty.csv"), "")
    _write(os.path.join(scratch_dir, "header only.csv"), "queue,other\n")
    got = scan_csv_folder(spark, scratch_dir, multiline=True)
    assert set(got.columns) == {"queue", "note", "other", "source_file"}
    assert sorted((r["queue"], r["note"], r["other"], r["source_file"]) for r in got.collect()) == [
        ("1", 'x, "y"', None, "a.csv"), ("2", None, None, "a.csv"), ("3", "two\nlines", None, "b.csv"),
    ]


def test_csv_line_with_missing_fields_fails(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "cut off.csv"), "queue,calls\n1,10\n2\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_csv_folder(spark, scratch_dir).collect()


def _xlsx(rows):
    """A minimal workbook with inline strings, numbers and missing cells (made-up content)."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{c}{i}", v) for c, v in zip("ABC", r)) + "</row>" for i, r in enumerate(rows, 1)
    )
    sheet = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'
    wb = (
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", wb)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_workbooks_first_sheet_by_header(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.xlsx"), "wb") as fh:
        fh.write(_xlsx([("date", "Staff_group", "volume"), (45658, "North", 12.5), ("2025-01-02", "North", None)]))
    with open(os.path.join(scratch_dir, "b b.xlsx"), "wb") as fh:
        fh.write(_xlsx([("Staff_group", "volume", "date"), ("South", 3, "2025-01-03 00:00:00")]))
    _write(os.path.join(scratch_dir, "skip.txt"), "not a workbook")
    got = sorted(tuple(r) for r in scan_workbooks(spark, scratch_dir).collect())
    assert got == [
        ("2025-01-02", "North", None, "a.xlsx"),
        ("2025-01-03 00:00:00", "South", "3", "b b.xlsx"),
        ("45658", "North", "12.5", "a.xlsx"),
    ]


def test_long_sheets_are_read_row_by_row(spark, scratch_dir):
    content = _xlsx([("name", "value"), *((f"row {i}", i) for i in range(60_000))])  # 6 MB of XML
    tracemalloc.start()
    count = sum(1 for _ in sheet_rows(content))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 60_001 and peak < 3_000_000
    with open(os.path.join(scratch_dir, "long.xlsx"), "wb") as fh:
        fh.write(content)
    got = scan_workbooks(spark, scratch_dir)
    assert got.columns == ["name", "value", "source_file"]
    assert got.agg(F.count("*"), F.sum(F.col("value").cast("long"))).first() == (60_000, 60_000 * 59_999 // 2)


def test_snapshot_rerun_in_same_month_replaces_only_that_month(spark, scratch_dir):
    root = os.path.join(scratch_dir, "snapshots")

    def df(v):
        return spark.createDataFrame([("voice", v)], "channel string, value double")

    publish_snapshot(df(1.0), root, D(2025, 5, 3))
    publish_snapshot(df(2.0), root, D(2025, 6, 1))
    publish_snapshot(df(3.0), root, D(2025, 6, 28))
    assert snapshot_label(D(2025, 6, 28)) == "2025-06-15"
    assert [r["value"] for r in read_snapshot(spark, root, "2025-06-15", "voice").collect()] == [3.0]
    assert [r["value"] for r in read_snapshot(spark, root, "2025-05-15", "voice").collect()] == [1.0]


EXPORT_DDL = (
    "queue string, agent_id bigint, startinterval timestamp_ntz, contacts_incoming double, "
    "contacts_handled_incoming double, contacts_abandoned_in_30_seconds double, source_file string, file_modified_at timestamp"
)
# made-up export rows: one interval restated in a later file, one tie on write time
ROWS = [
    ("1", 10, TS(2025, 1, 1, 9), 5.0, 4.0, 1.0, "f1", TS(2025, 1, 2)),
    ("1", 10, TS(2025, 1, 1, 9), 8.0, 8.0, 0.0, "f2", TS(2025, 1, 9)),
    ("1", None, TS(2025, 1, 1, 9, 30), 2.0, None, None, "f1", TS(2025, 1, 2)),
    ("2", 11, TS(2025, 1, 3, 9), 6.0, 6.0, 0.0, "f2", TS(2025, 1, 9)),
    ("2", 11, TS(2025, 1, 3, 9), 7.0, 7.0, 0.0, "f3", TS(2025, 1, 9)),
    ("9", 12, TS(2025, 1, 4, 9), 3.0, 3.0, 0.0, "f3", TS(2025, 1, 9)),
    ("Total", None, None, 99.0, 99.0, 0.0, "f3", TS(2025, 1, 9)),
]
DIRECTORY = [("Europe", "France", "Verdant", 1, "Support", "Voice"), ("Europe", "France", "Verdant", 2, "Billing", "Voice")]
DIRECTORY_DDL = "continent string, country string, brand string, queue bigint, category string, channel string"


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_extract_store_is_order_free_and_idempotent(spark, scratch_dir):
    exports = spark.createDataFrame(ROWS, EXPORT_DDL)
    directory = spark.createDataFrame(DIRECTORY, DIRECTORY_DDL)
    expected = _rows(daily_extract_from_intervals(newest_per_interval(interval_rows(exports)), directory))
    by_file = {f: exports.where(F.col("source_file") == f) for f in ("f1", "f2", "f3")}
    results = []
    for order in (("f1", "f2", "f3"), ("f3", "f2", "f1"), ("f2", "f1", "f3", "f2")):
        store = DailyExtractStore(spark, os.path.join(scratch_dir, "store-" + "".join(order)))
        applied = [store.merge(by_file[f], directory) for f in order]
        assert applied[:3] == [True, True, True]
        assert not store.merge(exports, directory)
        results.append(_rows(store.extract()))
    assert all(r == expected for r in results)
    by_day = {(r[0], r[4]): r[6] for r in expected}
    assert by_day[(D(2025, 1, 1), "Support")] == 10.0
    assert by_day[(D(2025, 1, 3), "Billing")] == 7.0
    assert by_day[(D(2025, 1, 4), "Support")] == 0.0


def test_late_row_adds_small_files_and_compaction_keeps_the_extract(spark, scratch_dir):
    directory = spark.createDataFrame(DIRECTORY, DIRECTORY_DDL)
    store = DailyExtractStore(spark, os.path.join(scratch_dir, "store"))
    # made-up intervals of three busy days
    many = [("1", a, TS(2025, 1, d, h), 1.0, 1.0, 0.0, "first", TS(2025, 1, 9)) for d in (1, 2, 3) for h in range(24) for a in range(50)]
    store.merge(spark.createDataFrame(many, EXPORT_DDL), directory)

    def files():
        root = os.path.join(scratch_dir, "store")
        names = [os.path.join(f, n) for f, _, found in os.walk(root) for n in found if n.endswith(".parquet")]
        return {n: (os.path.getmtime(n), spark.read.parquet(n).count()) for n in names}

    before = files()
    late = [("1", 7, TS(2025, 1, 2, 5), 101.0, 1.0, 0.0, "late", TS(2025, 2, 1))]
    store.merge(spark.createDataFrame(late, EXPORT_DDL), directory)
    after = files()
    assert {n: v for n, v in after.items() if n in before} == before
    assert sum(rows for n, (_, rows) in after.items() if n not in before) == 4  # interval, queue day, group day, file
    extract = _rows(store.extract())
    assert [r[6] for r in extract if r[4] == "Support"] == [1200.0, 1300.0, 1200.0]
    store.compact()
    assert _rows(store.extract()) == extract
    assert not store.merge(spark.createDataFrame(late, EXPORT_DDL), directory)
    store.merge(spark.createDataFrame([(*late[0][:3], 11.0, 1.0, 0.0, "later", TS(2025, 3, 1))], EXPORT_DDL), directory)
    store.compact()
    assert [r[6] for r in _rows(store.extract()) if r[4] == "Support"] == [1200.0, 1210.0, 1200.0]


def test_daily_load_from_csv_folder_writes_and_replaces_extract(spark, scratch_dir):
    from staffcast.plans.queue_daily import daily_extract_from_folder

    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    # made-up export files, the second with its columns in another order
    _write(
        os.path.join(folder, "site a 2025-01-01.csv"),
        "queue,startinterval,contacts_incoming,contacts_handled_incoming,contacts_abandoned_in_30_seconds,service_level_60_seconds\n"
        "1,2025-01-01 09:00:00,10,7,2,80%\n",
    )
    _write(
        os.path.join(folder, "site a 2025-01-03.csv"),
        "service_level_60_seconds,contacts_abandoned_in_30_seconds,contacts_handled_incoming,contacts_incoming,startinterval,queue\n"
        "n/a,,,4,2025-01-03 10:00:00,2\n",
    )
    mapping = spark.createDataFrame(
        [
            ("queue", "queue", "Yes"),
            ("interaction_date", "interaction_date", "Yes"),
            ("contacts_incoming", "calls_incoming", "Yes"),
            ("contacts_handled_incoming", "calls_handled_inbound", "Yes"),
            ("contacts_abandoned_in_30_seconds", "calls_abandoned_30s", "Yes"),
            ("service_level_60_seconds", "service_level", "Yes"),
        ],
        "original string, new string, active string",
    )
    directory = spark.createDataFrame(DIRECTORY, DIRECTORY_DDL)
    out = os.path.join(scratch_dir, "extract")
    daily_extract_from_folder(spark, folder, mapping, directory, out)
    daily_extract_from_folder(spark, folder, mapping, directory, out)
    got = sorted((r["interaction_date"], r["category"], r["calls_offered_adjusted"]) for r in spark.read.parquet(out).collect())
    assert got == [
        (D(2025, 1, 1), "Billing", 0.0), (D(2025, 1, 1), "Support", 8.0),
        (D(2025, 1, 2), "Billing", 0.0), (D(2025, 1, 2), "Support", 0.0),
        (D(2025, 1, 3), "Billing", 4.0), (D(2025, 1, 3), "Support", 0.0),
    ]
    broken = mapping.union(spark.createDataFrame([("missing_header", "missing_metric", "Yes")], mapping.schema))
    with pytest.raises(ValueError, match="missing_metric"):
        daily_extract_from_folder(spark, folder, broken, directory)


def test_a_stored_table_leaves_no_shuffle_files(spark):
    """They would add up over the steps of a long job, until the driver happens to collect garbage."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files() -> set[str]:
        return {f.name for folder in folders for f in Path(folder).rglob("shuffle_*.data")}

    before = files()
    sums = spark.range(100_000).groupBy((F.col("id") % 1000).alias("k")).count()
    assert stored(sums, "sums").count() == 1000 and cut_lineage(sums).count() == 1000
    names = {name.split("_")[1] for name in files() - before}
    for _ in range(50):  # the files go in the background
        if len(names) <= 2:  # those of the two counts above
            break
        time.sleep(0.2)
        names = {name.split("_")[1] for name in files() - before}
    assert len(names) <= 2
