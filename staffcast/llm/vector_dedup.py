"""Near-duplicate embeddings, found by range search in a pruned neighbour graph.

Vectors are placed in overlapping shards around pivots. Each shard, in blocks of bounded
size, gets a flat graph whose adjacency lists are pruned so that they keep near and far
neighbours in every direction. The lists that a vector has in several shards are united. A
greedy search then starts at the medoids of a block and at the vector itself, and expands
everything within range. Within the groups that this connects, links are counted by comparing
all members. A sample of vectors is compared with all others; if links are missing, the search
is repeated with wider shards. Similarities are computed in double precision.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.components import connected_components
from staffcast.llm.vectors import unit, usable_vectors
from staffcast.session import cut_lineage
from staffcast.sources.tables import read_table

#: Vectors of one block; a task holds two blocks at most.
BLOCK = 1_500
#: Pivots are sent to every task, so their number is bounded; beyond it, shards have more blocks.
MOST_PIVOTS = 1_024
#: A vector is in every shard whose pivot is this close to being its nearest, in cosine.
OVERLAP = 0.08
DEGREE = 16
#: Vectors whose links are checked, and the share of these that must have been found.
AUDITED = 1_000
LEAST_RECALL = 0.99

log = logging.getLogger(__name__)


def choose_pivots(vectors: DataFrame, number: int) -> np.ndarray:
    """Up to ``number`` unit vectors, picked by hash, no two of them similar."""
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(3 * number).select("vector").toPandas()["vector"]
    chosen: list[np.ndarray] = []
    for v in unit(np.stack(drawn)) if len(drawn) else []:
        if len(chosen) < number and (not chosen or np.max(np.stack(chosen) @ v) < 0.7):
            chosen.append(v)
    return np.stack(chosen) if chosen else np.empty((0, 0))


def pruned_graph(x: np.ndarray, degree: int = DEGREE, alpha: float = 1.2) -> np.ndarray:
    """Neighbour lists of the rows of ``x``, padded with -1.

    A neighbour is dropped if one that was taken before lies ``alpha`` times closer to it than
    the row itself does. Links are then made mutual, for up to ``degree`` more each.
    """
    n = len(x)
    if n < 2:
        return np.full((n, 1), -1)
    near = x @ x.T
    np.fill_diagonal(near, -2)
    width = min(n - 1, 3 * degree)
    pool = np.argpartition(-near, width - 1, axis=1)[:, :width]
    pool = np.take_along_axis(pool, np.argsort(-np.take_along_axis(near, pool, 1), axis=1, kind="stable"), 1)
    away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, pool, 1), 0))
    alive, rows = np.ones(pool.shape, bool), np.arange(n)
    taken = np.full((n, degree), -1)
    for k in range(degree):
        first = alive.argmax(1)
        some = alive[rows, first]
        pick = pool[rows, first]
        taken[some, k] = pick[some]
        between = np.sqrt(np.maximum(2 - 2 * near[pick[:, None], pool], 0))
        alive &= alpha * between > away
        alive[rows, first] = False
    source, target = np.repeat(rows, degree)[taken.ravel() >= 0], taken.ravel()[taken.ravel() >= 0]
    order = np.lexsort((-near[target, source], target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, degree), -1)
    back[target[place < degree], place[place < degree]] = source[place < degree]
    return np.concatenate((taken, back), axis=1)


def medoids(x: np.ndarray, number: int = 8) -> np.ndarray:
    """For each of ``number`` slices of the rows, the row nearest to the slice's mean."""
    slices = np.array_split(np.arange(len(x)), min(number, len(x)))
    return np.array([s[np.argmax(x[s] @ x[s].mean(0))] for s in slices])


def range_search(
    x: np.ndarray, graph: np.ndarray, queries: np.ndarray, own: np.ndarray | None, threshold: float, beam: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row of ``x``) with at least ``threshold`` cosine that the search reaches.

    Each step expands the ``beam`` best rows seen so far and every row within a little more
    than the range, until none is left.
    """
    starts, found = medoids(x), []
    for begin in range(0, len(queries), 256):
        q = queries[begin : begin + 256]
        rows = np.arange(len(q))
        near = np.full((len(q), len(x)), -2.0)
        opened = np.zeros(near.shape, bool)
        near[:, starts] = q @ x[starts].T
        if own is not None:
            near[rows, own[begin : begin + 256]] = 1.0
        while True:
            width = min(beam, len(x))
            edge = np.partition(near, -width, axis=1)[:, -width]
            wanted = (near > -2) & ~opened & (near >= np.minimum(edge, threshold - 0.05)[:, None])
            who, what = np.nonzero(wanted)
            if not len(who):
                break
            opened[who, what] = True
            reached = graph[what]
            who = np.repeat(who, graph.shape[1])[reached.ravel() >= 0]
            what = reached.ravel()[reached.ravel() >= 0]
            fresh = np.zeros(near.shape, bool)
            fresh[who, what] = True
            who, what = np.nonzero(fresh & (near == -2))
            for at in range(0, len(who), 50_000):
                a, b = who[at : at + 50_000], what[at : at + 50_000]
                near[a, b] = np.einsum("ij,ij->i", q[a], x[b])
        who, what = np.nonzero(near >= threshold)
        found.append((who + begin, what))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.empty(0, int),) * 2


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a label is a group's lowest row."""
    a, b = np.concatenate((a, np.arange(len(labels)))), np.concatenate((b, labels))
    while True:
        before = labels.copy()
        least = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, least)
        np.minimum.at(labels, b, least)
        labels = labels[labels]
        if np.array_equal(labels, before):
            return labels


def link_vectors(vectors: DataFrame, threshold: float = 0.95, overlap: float = OVERLAP) -> DataFrame:
    """Search distinct vectors (``vec_id, vector``) for pairs within range.

    Returns links ``a, b`` that connect all pairs found, not the pairs themselves.
    """
    vectors = cut_lineage(vectors.select("vec_id", "vector"))
    total = vectors.count()
    pivots = choose_pivots(vectors, min(MOST_PIVOTS, 1 + total // 1_000))

    def place(batches):
        for rows in batches:
            near = unit(np.stack(rows["vector"])) @ pivots.T
            held = near >= near.max(1, keepdims=True) - overlap
            rows["shards"] = [np.flatnonzero(h) for h in held]
            yield rows

    placed = vectors.mapInPandas(place, "vec_id bigint, vector array<double>, shards array<int>")
    placed = cut_lineage(placed.select("vec_id", "vector", F.explode("shards").alias("shard")))
    blocks = placed.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = cut_lineage(
        placed.join(F.broadcast(blocks), "shard")  # one row for each pivot at most
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    )

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        ids = rows["vec_id"].to_numpy()
        graph = pruned_graph(unit(np.stack(rows["vector"])))
        return pd.DataFrame({"vec_id": ids, "neighbours": [ids[g[g >= 0]] for g in graph]})

    lists = (
        members.select("shard", "block", "vec_id", "vector")
        .groupBy("shard", "block")
        .applyInPandas(build, "vec_id bigint, neighbours array<bigint>")
        .groupBy("vec_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    )

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        rows = rows.sort_values("vec_id", ignore_index=True)
        x, ids = unit(np.stack(rows["vector"])), rows["vec_id"].to_numpy()
        inside = np.flatnonzero(rows["block"].to_numpy() == low)
        asked = np.flatnonzero(rows["block"].to_numpy() == high)
        labels = np.arange(len(ids))
        if len(inside) and len(asked):
            names = ids[inside]
            lists = rows["neighbours"].to_numpy()[inside]
            flat = np.concatenate(lists)
            row = np.repeat(np.arange(len(inside)), [len(g) for g in lists])
            at = np.minimum(np.searchsorted(names, flat), len(names) - 1)
            row, at = row[names[at] == flat], at[names[at] == flat]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            graph = np.full((len(inside), max(1, int(place.max(initial=0)) + 1)), -1)
            graph[row, place] = at
            own = np.arange(len(inside)) if low == high else None
            who, what = range_search(x[inside], graph, x[asked], own, threshold)
            labels = merge_labels(labels, asked[who], inside[what])
        told = labels != np.arange(len(ids))
        return pd.DataFrame({"a": ids[told], "b": ids[labels[told]]})

    # every block meets every other block of its shard, itself included
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return cut_lineage(
        members.join(lists, "vec_id")
        .withColumn("met", met)
        .withColumn("low", F.least("block", "met"))
        .withColumn("high", F.greatest("block", "met"))
        .drop("met", "blocks")
        .groupBy("shard", "low", "high")
        .applyInPandas(search, "a bigint, b bigint")
    )


def count_links(vectors: DataFrame, labels: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links``: copies of other vectors within range, in the same component.

    ``vectors`` has ``vec_id, vector, copies``; ``labels`` has ``node, component`` of all nodes
    but those that name a component. Large components are compared in blocks, small ones
    several at a time.
    """
    members = cut_lineage(labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct()))
    together = 1 + members.count() // BLOCK
    large = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    placed = (
        vectors.join(members.withColumnRenamed("node", "vec_id"), "vec_id")
        .join(F.broadcast(large), "component", "left")  # one row for each BLOCK vectors at most
        .withColumn("alone", F.when(F.col("blocks") > 1, F.col("component")))
        .withColumn("few", F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("component"), F.lit(together))))
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "met"))
        .withColumn("high", F.greatest("block", "met"))
        .drop("met", "blocks")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, copies, component = unit(np.stack(rows["vector"])), rows["copies"].to_numpy(float), rows["component"].to_numpy()
        inside = np.flatnonzero(rows["block"] == rows["low"])
        asked = np.flatnonzero(rows["block"] == rows["high"])
        links = np.zeros(len(rows))
        for at in range(0, len(asked), 256):
            q = asked[at : at + 256]
            near = (x[q] @ x[inside].T >= threshold) & (component[q, None] == component[inside]) & (q[:, None] != inside)
            near = near.astype(float)
            links[q] += near @ copies[inside]
            if rows["low"].iloc[0] != rows["high"].iloc[0]:
                links[inside] += copies[q] @ near
        return pd.DataFrame({"vec_id": rows["vec_id"], "n_links": links.astype(np.int64)})

    found = placed.groupBy("alone", "few", "low", "high").applyInPandas(compare, "vec_id bigint, n_links bigint")
    return found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def link_recall(vectors: DataFrame, links: DataFrame, threshold: float = 0.95) -> float:
    """The share of links that ``links`` counts, for vectors drawn by hash and compared with all."""
    drawn = vectors.orderBy(F.xxhash64(F.lit("audit"), "vec_id"), "vec_id").limit(AUDITED).select("vec_id", "vector").toPandas()
    if drawn.empty:
        return 1.0
    ids, x = drawn["vec_id"].to_numpy(), unit(np.stack(drawn["vector"]))

    def compare(batches):
        for rows in batches:
            near = unit(np.stack(rows["vector"])) @ x.T >= threshold
            near &= rows["vec_id"].to_numpy()[:, None] != ids
            n_true = (rows["copies"].to_numpy(float) @ near).astype(np.int64)
            yield pd.DataFrame({"vec_id": ids[n_true > 0], "n_true": n_true[n_true > 0]})

    true = vectors.mapInPandas(compare, "vec_id bigint, n_true bigint").groupBy("vec_id").agg(F.sum("n_true").alias("n_true"))
    counted = F.least("n_true", F.coalesce("n_links", F.lit(0)))
    recall = true.join(links, "vec_id", "left").select(F.sum(counted) / F.sum("n_true")).first()[0]
    return 1.0 if recall is None else recall  # None: the sample has no links


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group the rows of ``table`` (``vec_id, embedding``) by cosine similarity.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows within range),
    ``component_id`` (smallest ``vec_id`` that links lead to) and ``kept``, true for the one row
    of each group that stays. Vectors without a direction (null, zero, or with null or
    non-finite components) link with nothing. Vectors must have equal lengths.
    """
    rows = usable_vectors(table)
    distinct = cut_lineage(
        rows.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    vectors = distinct.select(F.col("first").alias("vec_id"), "vector", "copies")
    overlap = OVERLAP
    while True:
        labels = connected_components(link_vectors(vectors, threshold, overlap))
        links = cut_lineage(count_links(vectors, labels, threshold))
        recall = link_recall(vectors, links, threshold)
        log.info("%.4f of the links of sampled vectors found with an overlap of %s", recall, overlap)
        if recall >= LEAST_RECALL or overlap >= 2:  # then every shard holds every vector
            break
        overlap = max(2 * overlap, 0.08)
    groups = (
        distinct.join(links.withColumnRenamed("vec_id", "first"), "first", "left")
        .join(labels.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    linked = rows.join(groups, "vector").select("vec_id", "n_links", "component_id")
    alone = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).join(
        rows.select("vec_id").distinct(), "vec_id", "left_anti"
    )
    every = linked.unionByName(
        alone.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    )
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings", ["vec_id", "embedding"]))
