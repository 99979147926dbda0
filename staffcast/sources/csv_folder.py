"""Reading a folder of CSV exports whose files each carry their own header.

Spark's CSV reader binds columns *by position* across the files of one read,
so files with reordered headers would silently swap columns. The scan
therefore reads each file's header line on the executors, numbers the distinct
headers, and joins that number to the lines of the files, which are then
parsed by their own header. Only the distinct headers reach the driver, however
many files there are. Everything is read as text and cast once, so type
conflicts between files cannot break the read.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffcast.session import stored

SOURCE_FILE = "source_file"
#: A line of a CSV file; quoted fields may hold line breaks.
RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'


def list_files(spark: SparkSession, folder: str, extension: str = "csv") -> DataFrame:
    """Files directly in ``folder`` whose name ends in ``.<extension>`` (case-sensitive).

    The listing is done by Spark's file index without reading file contents.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{extension}")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", F.col("_metadata.file_path").alias("file"))
    )


def _local_path(uri: str) -> str:
    return uri[len("file:") :] if uri.startswith("file:") else uri


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs

    for batch in batches:
        lines = []
        for uri in batch["path"]:
            if uri.startswith("file:"):
                fs, path = pafs.LocalFileSystem(), _local_path(uri)
            else:
                fs, path = pafs.FileSystem.from_uri(uri)
            with fs.open_input_stream(path) as stream:
                head = b""
                while b"\n" not in head:
                    chunk = stream.read(65536)
                    if not chunk:
                        break
                    head += chunk
            lines.append(head.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r"))
        yield pd.DataFrame({"file": batch["file"], "header": lines})


def file_headers(files: DataFrame) -> DataFrame:
    """``file, header``: the first line of each file, read on the executors."""
    return files.mapInPandas(_first_lines, "file string, header string")


def decoded_file_name() -> F.Column:
    """The file's base name as written: Spark reports it percent-encoded but leaves ``+`` literal."""
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def scan_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | None = None,
    extension: str = "csv",
    multiline: bool = False,
) -> DataFrame:
    """Read every ``.csv`` file directly in ``folder`` into one table, columns matched by header name.

    A column absent from a file is NULL for its rows; empty fields are NULL.
    Each row is tagged with its file's base name in ``source_file``. With
    ``schema``, the result has exactly its columns and types (text is cast
    at the end); without it, every column stays text. Quoted fields use
    doubled quotes; set ``multiline`` when quoted fields may contain line
    breaks (each file is then read by one task). Blank lines and repeats of a
    file's header are skipped; a line with more or fewer fields than its header fails the job.
    """
    files = stored(file_headers(list_files(spark, folder, extension)), "file-headers")
    headers = sorted(r["header"] for r in files.select("header").distinct().collect() if r["header"])
    if not headers:
        if schema is None:
            raise ValueError(f"no .{extension} files with a header in {folder}")
        return spark.createDataFrame([], schema)

    lines = (
        spark.read.option("pathGlobFilter", f"*.{extension}")
        .option("recursiveFileLookup", "false")
        .text(folder, wholetext=multiline)
        .select("value", F.col("_metadata.file_path").alias("file"), decoded_file_name().alias(SOURCE_FILE))
    )
    if multiline:
        records = F.regexp_extract_all("value", F.lit(RECORD), F.lit(0))
        lines = lines.select(F.explode(records).alias("value"), "file", SOURCE_FILE)
    if len(headers) == 1:
        lines = lines.withColumn("kind", F.lit(1))
    else:
        kind = F.array_position(F.array(*[F.lit(h) for h in headers]), F.col("header")).cast("int")
        lines = lines.join(files.select("file", kind.alias("kind")), "file")

    columns: dict[str, list[F.Column]] = {}
    parsed = {}
    for number, header in enumerate(headers, 1):
        names = next(csv.reader(io.StringIO(header)))
        if len(set(names)) < len(names):
            raise ValueError(f"a header in {folder} names a column twice: {header}")
        fields = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
        own = (F.col("kind") == number) & ~F.col("value").isin(header, "\ufeff" + header)
        parsed[f"_{number}"] = F.when(own, F.from_csv("value", fields, {"mode": "FAILFAST", "escape": '"'}))
        for name in names:
            columns.setdefault(name, []).append(F.col(f"_{number}").getField(name))
    # one struct for each header; a line has that of its own file only
    rows = lines.where(F.trim("value") != "").select(SOURCE_FILE, *[c.alias(name) for name, c in parsed.items()])
    rows = rows.where(" or ".join(f"{name} is not null" for name in parsed))
    out = rows.select(*[F.coalesce(*found).alias(name) for name, found in columns.items()], SOURCE_FILE)
    if schema is None:
        return out
    cols = []
    for f in schema.fields:
        if f.name == SOURCE_FILE:
            cols.append(F.col(SOURCE_FILE).cast(f.dataType).alias(f.name))
        elif f.name in out.columns:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return out.select(*cols)
