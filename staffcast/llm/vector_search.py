"""Nearest neighbours of embeddings, by greedy search in a graph built with NN-descent.

A neighbour of a neighbour is likely a neighbour. Starting from the best of a random block,
each round brings the neighbours of every vector together in one row, compares them with each
other, and keeps the nearest ones of each. Queries then walk the graph: they open the nearest
vectors seen so far and look at their neighbours, until the nearest ones are all open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.vectors import matrix, usable_vectors
from staffcast.session import cut_lineage
from staffcast.sources.tables import read_table

#: Neighbours that the graph keeps for each vector.
DEGREE = 20
ROUNDS = 4
#: Vectors that a query keeps in view, and how many of them it opens at a time.
VIEW = 600
OPEN = 200
#: Vectors that are compared with each other to begin with.
BLOCK = 1_000


def squared_distances(x: np.ndarray) -> np.ndarray:
    """Between all rows of each matrix in a stack; a row's distance to itself is infinite."""
    norms = np.einsum("...ij,...ij->...i", x, x)
    apart = norms[..., :, None] + norms[..., None, :] - 2 * x @ np.swapaxes(x, -1, -2)
    apart[..., np.arange(x.shape[-2]), np.arange(x.shape[-2])] = np.inf
    return np.maximum(apart, 0)


def _packed(x: np.ndarray, typical: float) -> list[bytes]:
    """Each row in single precision with a scale of its own, in units of ``typical``."""
    own = np.abs(x).max(axis=1, keepdims=True)
    with np.errstate(over="ignore"):
        scale = np.minimum(own / typical, 1e150)  # squares stay finite
    return [s.tobytes() + v.tobytes() for s, v in zip(scale, (x / own).astype(np.float32), strict=True)]


def _unpacked(rows: list[bytes]) -> np.ndarray:
    width = (len(rows[0]) - 8) // 4
    held = np.frombuffer(b"".join(rows), np.dtype([("scale", np.float64), ("parts", np.float32, (width,))]))
    return held["parts"] * held["scale"][:, None]


def _begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(at, BLOCK)
            ids = batch.column("vec_id").to_numpy()
            apart = squared_distances(_unpacked(batch.column("packed").to_pylist()))
            width = min(DEGREE, len(ids) - 1)
            near = np.argpartition(apart, width - 1, axis=1)[:, :width] if width else np.empty((len(ids), 0), int)
            yield _lists(ids, ids[near], np.take_along_axis(apart, near, 1))


def _lists(ids: np.ndarray, near: np.ndarray, apart: np.ndarray) -> pa.RecordBatch:
    """One row for each id, with its neighbours and their distances."""
    offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * near.shape[1])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.ListArray.from_arrays(offsets, pa.array(near.ravel(), pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(apart.ravel())),
        ],
        ["vec_id", "near", "apart"],
    )


def _introduce(batches: Iterator[pa.RecordBatch], told: int = 6) -> Iterator[pa.RecordBatch]:
    """Compare the vectors gathered in each row; tell each one the ``told`` nearest others."""
    for batch in batches:
        for ids, packed in zip(batch.column("ids"), batch.column("vectors"), strict=True):
            ids = ids.values.to_numpy()
            if len(ids) < 2:
                continue
            apart = squared_distances(_unpacked(packed.as_py()))
            width = min(told, len(ids) - 1)
            near = np.argpartition(apart, width - 1, axis=1)[:, :width]
            yield _lists(ids, ids[near], np.take_along_axis(apart, near, 1))


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the ``DEGREE`` nearest of all neighbours that a vector was told."""
    for batch in batches:
        ids, nears, aparts = [], [], []
        for vec_id, near, apart in zip(batch.column("vec_id").to_pylist(), batch.column("near"), batch.column("apart"), strict=True):
            near, apart = near.values.to_numpy(), apart.values.to_numpy()
            near, first = np.unique(near, return_index=True)
            order = np.lexsort((near, apart[first]))[:DEGREE]
            ids.append(vec_id)
            nears.append(near[order])
            aparts.append(apart[first][order])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(nears, pa.list_(pa.int64())), pa.array(aparts, pa.list_(pa.float64()))],
            ["vec_id", "near", "apart"],
        )


_LISTS = "vec_id bigint, near array<bigint>, apart array<double>"


def neighbour_graph(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Approximate nearest neighbours of all ``vectors`` (``vec_id, vector``): ``vec_id, near``."""
    typical = vectors.select(F.percentile_approx(F.array_max(F.transform("vector", F.abs)), 0.5)).first()[0] or 1.0

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                small = pa.array(_packed(matrix(batch.column("vector")), typical), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), small], ["vec_id", "packed"])

    def merged(told: DataFrame) -> DataFrame:
        return cut_lineage(
            told.groupBy("vec_id")
            .agg(F.flatten(F.collect_list("near")).alias("near"), F.flatten(F.collect_list("apart")).alias("apart"))
            .mapInArrow(_nearest, _LISTS)
        )

    packed = cut_lineage(vectors.mapInArrow(shrink, "vec_id bigint, packed binary"))

    def begun(draw: int) -> DataFrame:
        order = F.xxhash64(F.lit(draw), "vec_id")
        return packed.repartition(order).sortWithinPartitions(order).mapInArrow(_begin, _LISTS)

    # Two draws of blocks: within one alone, no vector would hear of another block.
    lists = merged(begun(0).unionByName(begun(1)))
    for _ in range(rounds):
        links = lists.select("vec_id", F.explode("near").alias("other"))
        # who names a vector is met there as well, up to DEGREE of them drawn by hash
        drawn = Window.partitionBy("other").orderBy(F.xxhash64("vec_id", "other"))
        back = links.withColumn("rank", F.row_number().over(drawn)).where(F.col("rank") <= DEGREE)
        met = links.unionByName(back.select(F.col("other").alias("vec_id"), F.col("vec_id").alias("other"))).distinct()
        gathered = (
            met.join(packed.withColumnRenamed("vec_id", "other"), "other")
            .groupBy("vec_id")
            .agg(F.collect_list(F.struct("other", "packed")).alias("all"))
            .select(F.col("all.other").alias("ids"), F.col("all.packed").alias("vectors"))
        )
        lists = merged(gathered.mapInArrow(_introduce, _LISTS).unionByName(lists))
    return lists.select("vec_id", "near")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            gap = matrix(batch.column("asked")) - matrix(batch.column("vector"))
            apart = pa.array(np.sqrt(np.einsum("ij,ij->i", gap, gap)))
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("vec_id"), apart], ["query_id", "vec_id", "score"])


def search_graph(
    vectors: DataFrame, links: DataFrame, queries: DataFrame, view: int = VIEW, opened: int = OPEN
) -> DataFrame:
    """Walk from the vector ``start`` of every query (``query_id, asked, start``) to the nearest ones.

    ``links`` has ``vec_id, other``. Returns what each query has in view at the end:
    ``query_id, vec_id, score`` with exact Euclidean distances.
    """

    def measured(pairs: DataFrame) -> DataFrame:
        whole = pairs.join(vectors, "vec_id").join(queries.select("query_id", "asked"), "query_id")
        return whole.select("query_id", "vec_id", "asked", "vector").mapInArrow(
            _measure, "query_id bigint, vec_id bigint, score double"
        )

    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    seen = measured(queries.select("query_id", F.col("start").alias("vec_id"))).withColumn("open", F.lit(False))
    while True:
        ranked = seen.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= view).drop("rank")
        closed_first = Window.partitionBy("query_id").orderBy("open", "score", "vec_id")
        ranked = ranked.withColumn("turn", F.row_number().over(closed_first))
        ranked = cut_lineage(ranked.withColumn("now", ~F.col("open") & (F.col("turn") <= opened)).drop("turn"))
        now = ranked.where("now").select("query_id", "vec_id")
        if now.isEmpty():
            return ranked.select("query_id", "vec_id", "score")
        reached = now.join(links, "vec_id").select("query_id", F.col("other").alias("vec_id")).distinct()
        fresh = reached.join(ranked, ["query_id", "vec_id"], "left_anti")
        seen = ranked.select("query_id", "vec_id", "score", (F.col("open") | F.col("now")).alias("open")).unionByName(
            measured(fresh).withColumn("open", F.lit(False))
        )


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries``, itself left out.

    Both have ``vec_id, embedding``, and queries are rows of the table. Returns ``query_id,
    rank, vec_id, score``, by Euclidean distance and then by ``vec_id``. Vectors without a
    direction take no part. Of equal vectors, only the k + 1 with the smallest ids can be among
    anyone's nearest, so the graph holds no more of them.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    held = cut_lineage(
        usable_vectors(table).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    )
    nodes = held.select("vec_id", "vector")
    lists = neighbour_graph(nodes).select("vec_id", F.explode("near").alias("other"))
    links = cut_lineage(
        lists.unionByName(lists.select(F.col("other").alias("vec_id"), F.col("vec_id").alias("other")))
        .distinct()
        .unionByName(  # copies know each other
            held.where("copy = 1").select("vector", F.col("vec_id").alias("first")).join(held.where("copy > 1"), "vector")
            .select(F.col("first").alias("vec_id"), F.col("vec_id").alias("other"))
        )
    )
    firsts = held.where("copy = 1").select("vector", F.col("vec_id").alias("start"))
    asked = cut_lineage(
        usable_vectors(queries).dropDuplicates(["vec_id"]).join(firsts, "vector")
        .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), "start")
    )
    found = search_graph(nodes, links, asked).where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = read_table(spark, tables, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(table, table.where("vec_id % 100 = 0"))
