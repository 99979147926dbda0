"""Placement of rows on named shards by a lookup table that all shards fill in turn.

Every shard has its own order of preference over the slots of a table whose size is a
prime number, and the shards take turns to claim the next free slot they like best. Shards
end up with equally many slots, and when one is added or removed, most slots keep their
shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.sources.tables import read_table

#: A prime well above a hundred slots per shard for up to 600 shards.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it."""
    if not shards or len(shards) > size or len(set(shards)) < len(shards):
        raise ValueError("name at least one shard, each once, and no more than there are slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime number, not {size}")
    places, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1)
    table = [-1] * size
    free = size
    while free:
        for shard, step in enumerate(steps):
            while table[places[shard]] >= 0:
                places[shard] = (places[shard] + step) % size
            table[places[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place_on_shards(
    rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE, column: str = "shard"
) -> DataFrame:
    """Add ``column``, the name of each row's shard, from a hash of its ``keys``.

    Rows with equal keys go to the same shard, null keys too. To spread a key that holds a
    large part of the rows, name a further column that tells its rows apart. The table has
    ``size`` rows whatever the input, so it is broadcast, and no row is shuffled. A column
    that is already called ``column`` is replaced.
    """
    claimed = ",".join(map(str, lookup_table(shards, size)))
    table = rows.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(claimed), ",")).alias("_slot", "_shard")
    )
    names = F.lit(list(shards))
    table = table.select("_slot", F.element_at(names, F.col("_shard").cast("int") + 1).alias("_shard"))
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    return (
        rows.drop(column)
        .withColumn("_slot", slot)
        .join(F.broadcast(table), "_slot")
        .withColumnRenamed("_shard", column)
        .drop("_slot")
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The training shard, of 256, that each document belongs to: ``doc_id, shard``."""
    documents = read_table(spark, tables, "documents", ["doc_id"]).select("doc_id")
    return place_on_shards(documents, ["doc_id"], [f"shard-{k:03d}" for k in range(256)])
