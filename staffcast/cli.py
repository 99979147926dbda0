"""Command-line entry: run one planning job over a folder of tables and write its result.

    python -m staffcast.cli queue_daily_volume --tables /shared/tables --out /shared/out/daily
    python -m staffcast.cli daily-load --exports /shared/exports --tables /shared/tables --out /shared/extract
    python -m staffcast.cli list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from staffcast.plans import audits, features, forecast, queue_daily, roster, volume_series

MODULES = (queue_daily, audits, roster, volume_series, features, forecast)


def jobs() -> dict:
    """Every public job of the form ``job(spark, data_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and code is not None
                and code.co_varnames[:2] == ("spark", "data_dir")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staffcast")
    parser.add_argument("job", help="job name, 'daily-load' or 'list'")
    parser.add_argument("--tables", help="folder of Parquet tables")
    parser.add_argument("--exports", help="folder of raw CSV export files (daily-load)")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName(f"staffcast-{args.job}").getOrCreate()
    if args.job == "daily-load":
        from staffcast.sources.tables import read_table

        queue_daily.daily_extract_from_folder(
            spark,
            args.exports,
            read_table(spark, args.tables, "column_map"),
            read_table(spark, args.tables, "queue_directory"),
            args.out,
        )
        return 0
    table = jobs()[args.job](spark, args.tables)
    table.write.mode("overwrite").format(args.format).option("header", True).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
