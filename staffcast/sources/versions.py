"""Tables that are replaced as a whole: each version has a folder, and the one announced last counts.

Nothing is overwritten, so readers of the version before are not disturbed, and a job that stops
half-way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.sources.tables import read_if_exists

_ANNOUNCED = "number int, folder string"


class Versions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, str | None]:
        announced = read_if_exists(self.spark, f"{self.root}/versions", _ANNOUNCED)
        last = None if announced is None else announced.agg(F.max(F.struct("number", "folder"))).first()[0]
        return (last["number"], last["folder"]) if last else (0, None)

    def current(self) -> str | None:
        """The folder of the version that counts, if there is one."""
        folder = self._latest()[1]
        return folder and f"{self.root}/{folder}"

    def new_folder(self) -> str:
        """A folder for the next version; it counts once it is announced."""
        return f"{self.root}/{uuid.uuid4().hex[:12]}"

    def announce(self, folder: str) -> None:
        row = (self._latest()[0] + 1, folder.rsplit("/", 1)[1])
        self.spark.createDataFrame([row], _ANNOUNCED).write.mode("append").parquet(f"{self.root}/versions")

    def replace(self, table: DataFrame) -> DataFrame:
        """Make ``table`` the current version and return it as written."""
        folder = self.new_folder()
        table.write.parquet(folder)
        self.announce(folder)
        return self.spark.read.parquet(folder)
