"""Exact set-similarity join of documents on their word shingles.

Two documents link when their shingle sets reach a Jaccard similarity. The join is
exact, and it never lists the pairs within a group of copies.

How candidates are found. Two sets that link differ in a bounded number of shingles, so
if the universe of shingles is cut by hash into more segments than that, some segment
must hold the same shingles in both sets (the pigeonhole principle). Sets are put in
bands by size; every band has its own number of segments, and a set is indexed under its
own band and under the next one, where its larger partners are. How a band is indexed is
chosen by cost (``band_layout``):

* large sets index each segment as it is. Some spare segments are added, so that every set
  may leave out its empty segments and its most crowded ones, where unrelated documents
  meet, and still share another one with each partner;
* small sets index half as many segments, twice as long, each together with its
  one-deletion neighbours, so that a segment still matches when one shingle differs.

Candidates are then checked against the whole sets, in two passes. First every set is
compared with the leader of each of its keys, the set whose keys are the most widely
shared. That joins groups of near copies without listing their pairs. Sets that share a
key but are not connected yet are compared with each other where few sets have the key.
Where many have it, sets are described by their differences from the leader. Two sets with
no difference in common can only link if both link with the leader, which the first pass has
seen, so the others are found by the differences that they share (``_alike``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.components import connected_components
from staffcast.llm.words import mix, shingle_set
from staffcast.session import cut_lineage, scratch_path, session_setting, shuffles_dropped, stored
from staffcast.sources.tables import read_table

#: Buckets of the count sketch that rules out most candidates before whole sets are read.
SKETCH_BUCKETS = 64
#: Words of 64 bits in the parity sketch that rules out most candidates within crowded groups.
PARITY_WORDS = 4
#: A key that more sets share than this counts as crowded.
CROWDED = 32
#: So many sets of a crowded group tell which differences from its leader are common there.
SAMPLE = 32
#: Bytes that Spark hands to Python at once, so that batches of long texts or sets take little memory.
BATCH_BYTES = 4_000_000
#: Parts in which pairs are compared on their whole sets, one after the other.
SLICES = 4
#: Bits of the broadcast filter that spares sets without a candidate (8 MB, whatever the input).
FILTER_BITS = 26


@dataclass(frozen=True)
class Layout:
    """How one size band is indexed."""

    segments: int  # 0: only equal sets can link, and those need no index
    deletions: bool = False
    empties: int = 0  # how many empty segments a set may leave out
    crowded: int = 0  # how many crowded segments a set may leave out


def band_edges(percent: int, size: int) -> list[int]:
    """Smallest set size of each band, up to the band after the one that holds ``size``.

    A set that reaches ``percent`` similarity with one of band b is in band b or b - 1,
    if it is the smaller of the two.
    """
    edges = [1]
    while edges[-1] <= size:
        edges.append(edges[-1] * 100 // percent + 1)
    return [*edges, edges[-1] * 100 // percent + 1]


def band_layout(low: int, high: int, percent: int) -> Layout:
    """The cheaper of both ways to index sets of ``low`` to ``high`` shingles."""
    differ = (100 - percent) * 2 * high // (100 + percent)
    if not differ:
        return Layout(0)
    long_segments = differ // 2 + 1
    smallest = low * percent / 100  # of the partners that a set in this band can have
    crowded = 1 + differ // 20
    empties = 0
    for _ in range(50):
        segments = differ + 1 + empties + 2 * crowded
        expected = segments * math.exp(-smallest / segments)
        needed = math.ceil(expected + 3 * math.sqrt(expected))
        if needed <= empties:
            break
        empties = needed
    # With deletions, a set has a key for each shingle besides one for each segment. Sets
    # too small for spare segments of a useful length take that way in any case.
    if needed <= empties and low >= 40 and low >= 1.5 * segments:
        return Layout(segments, False, empties, crowded)
    return Layout(long_segments, True)


def segment_keys(shingles: np.ndarray, band: int, layout: Layout) -> np.ndarray:
    """Index keys of one set under one band; the lowest 8 bits of a key name the band."""
    if not layout.segments:
        return np.empty(0, np.uint64)
    segment = (mix(shingles + np.uint64(band)) >> np.uint64(20)) % np.uint64(layout.segments)
    sums = np.zeros(layout.segments, np.uint64)
    np.add.at(sums, segment.astype(np.int64), mix(shingles))
    held = np.bincount(segment.astype(np.int64), minlength=layout.segments)
    seed = mix(np.arange(layout.segments, dtype=np.uint64) * np.uint64(256) + np.uint64(band % 256))
    if layout.deletions:
        shorter = mix(sums[segment.astype(np.int64)] - mix(shingles) + seed[segment.astype(np.int64)])
        keys = np.concatenate((mix(sums + seed), shorter))
    else:
        keys = mix(sums + seed)
        if layout.segments - np.count_nonzero(held) <= layout.empties:
            keys = keys[held > 0]
    return (keys & ~np.uint64(255)) | np.uint64(band % 256)


def index_keys(shingles: np.ndarray, percent: int, layouts: dict[int, Layout]) -> np.ndarray:
    """All index keys of a set: those of its own size band and of the next one.

    ``layouts`` keeps the bands' layouts from one set to the next.
    """
    if not len(shingles):
        return np.empty(0, np.uint64)
    edges = band_edges(percent, len(shingles))
    bands = range(len(edges) - 3, len(edges) - 1)
    for b in bands:
        if b not in layouts:
            layouts[b] = band_layout(edges[b], edges[b + 1] - 1, percent)
    return np.unique(np.concatenate([segment_keys(shingles, b, layouts[b]) for b in bands]))


def set_identity(shingles: np.ndarray) -> int:
    """64-bit name of a set: equal sets share it, whatever their texts."""
    total = mix(np.uint64(len(shingles)) + shingles.sum(dtype=np.uint64) + mix(shingles).sum(dtype=np.uint64)[None])
    return int(total.view(np.int64)[0])


def _described(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), size)
            if len(shingles):
                counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % SKETCH_BUCKETS, minlength=SKETCH_BUCKETS)
                sketch = np.minimum(counts, 65535).astype(np.uint16).tobytes()
                rows.append((len(shingles), set_identity(shingles), sketch))
            else:
                rows.append((0, None, None))
        n, node, sketch = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(sketch, pa.binary())],
            ["doc_id", "n_shingles", "node", "sketch"],
        )


def _indexed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # equal sets of one task are indexed once
    layouts: dict[int, Layout] = {}
    for batch in batches:
        keys, nodes, held = [], [], 0
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), size)
            node = set_identity(shingles) if len(shingles) else None
            if node is not None and node not in seen:
                seen.add(node)
                keys.append(index_keys(shingles, percent, layouts))
                nodes.append(np.full(len(keys[-1]), node))
                held += len(keys[-1])
            if held > 200_000:
                yield _pairs_batch(keys, nodes, "key", "node")
                keys, nodes, held = [], [], 0
        if held:
            yield _pairs_batch(keys, nodes, "key", "node")


def _pairs_batch(first: list[np.ndarray], second: list[np.ndarray], *names: str) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (first, second)]
    return pa.RecordBatch.from_arrays(columns, list(names))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and node: those whose key another node has as well, once each."""
    last_key, last_node, told = None, None, False
    for batch in batches:
        key, node = (batch.column(i).to_numpy() for i in range(2))
        if not len(key):
            continue
        if last_key is not None:
            key, node = np.concatenate(([last_key], key)), np.concatenate(([last_node], node))
        fresh = np.concatenate(([True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])))
        told_first = told
        key, node = key[fresh], node[fresh]
        same = key[1:] == key[:-1]
        keep = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        last_key, last_node, told = key[-1], node[-1], bool(keep[-1]) or (len(key) == 1 and told_first)
        if told_first:
            keep[0] = False
        yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(node[keep])], ["key", "node"])


def _wanted_sets(batches: Iterator[pa.RecordBatch], size: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        nodes, sets, held = [], [], 0
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), size)
            if not len(shingles) or (node := set_identity(shingles)) in seen:
                continue
            place = node & ((1 << FILTER_BITS) - 1)
            if int(wanted[place >> 6]) >> (place & 63) & 1:
                seen.add(node)
                nodes.append(node)
                sets.append(shingles.tobytes())
                held += len(sets[-1])
            if held > 8_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(sets, pa.binary())], ["node", "shingles"])
                nodes, sets, held = [], [], 0
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(sets, pa.binary())], ["node", "shingles"])


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose bucket counts differ by more than linked sets can."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, SKETCH_BUCKETS).astype(np.int64)
            for c in ("sketch_a", "sketch_b")
        )
        total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        differ = np.maximum(np.abs(a - b).sum(1), np.abs(batch.column("n_a").to_numpy() - batch.column("n_b").to_numpy()))
        keep = differ * (100 + percent) <= (100 - percent) * total
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit set for each node; other nodes may share a bit."""
    place = F.col("node").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = (
        nodes.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(node & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def similar_sets(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``described_and_linked``, with small batches in the Python tasks."""
    with session_setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        return described_and_linked(docs, size, percent)


def described_and_linked(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Describe each document's shingle set, and link the sets.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, n_shingles, node`` (equal sets
    share a node) and the links ``a, b`` between nodes: enough of them to connect every
    pair of sets that can reach each other, each one checked on the whole sets.
    """
    described = cut_lineage(
        docs.mapInArrow(
            lambda batches: _described(batches, size), "doc_id bigint, n_shingles bigint, node bigint, sketch binary"
        )
    )
    nodes = (
        described.where("node is not null")
        .groupBy("node")
        .agg(F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch"))
    )

    postings = (
        docs.select("text")
        .mapInArrow(lambda batches: _indexed(batches, size, percent), "key bigint, node bigint")
        .repartition("key")
        .sortWithinPartitions("key", "node")
        .mapInArrow(_shared, "key bigint, node bigint")
    )
    # Parquet takes about half the room of a checkpoint, and these two have no partitioning worth keeping
    postings = stored(_without_crowded(stored(postings, "postings"), percent), "postings")
    leaders = postings.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"), F.count("*").alias("crowd"))
    postings = cut_lineage(postings.drop("weight").join(leaders.where("crowd > 1"), "key"))

    def possible(pairs: DataFrame) -> DataFrame:
        """Candidate pairs that a cheap bound doesn't rule out."""
        left, right = (nodes.select(*[F.col(c).alias(f"{n}{s}") for c, n in (("node", ""), ("n", "n_"), ("sketch", "sketch_"))]) for s in "ab")
        return cut_lineage(
            pairs.join(left, "a")
            .join(right, "b")
            .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
            .mapInArrow(lambda batches: _possible(batches, percent), "a bigint, b bigint")
        )

    def sets_of(wanted: DataFrame) -> DataFrame:
        """The whole sets of at least the wanted nodes."""
        bitmap = _node_filter(wanted)
        return cut_lineage(
            docs.select("text")
            .mapInArrow(lambda batches: _wanted_sets(batches, size, bitmap), "node bigint, shingles binary")
            .groupBy("node")
            .agg(F.max("shingles").alias("shingles"))
        )

    def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        return _with_sets(pairs, sets, lambda batches: _linked(batches, percent), "a bigint, b bigint")

    stars = postings.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    near = possible(stars)
    links = linked(near, sets_of(_ends(near)))

    labels = connected_components(links)
    placed = postings.join(labels, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    mixed = placed.groupBy("key").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo <> hi")
    placed = cut_lineage(placed.join(mixed.select("key"), "key", "left_semi").where("node <> leader"))
    few = placed.where(F.col("crowd") <= CROWDED).select("key", "node", "part")
    near = possible(
        few.join(few.select("key", F.col("node").alias("b"), F.col("part").alias("part_b")), "key")
        .where("part < part_b")
        .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))
        .distinct()
    )
    crowds = placed.where(F.col("crowd") > CROWDED).select(F.col("leader").alias("a"), F.col("node").alias("b"), "part").distinct()
    sets = sets_of(_ends(near).unionByName(_ends(crowds)))
    return described.drop("sketch"), links.unionByName(linked(near.unionByName(_alike(crowds, sets, percent)), sets))


def _small_batches(spark: SparkSession, rows: int = 500):
    """Hand fewer rows at once to Python while rows hold whole sets, so that they take little memory."""
    return session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _with_sets(
    pairs: DataFrame,
    sets: DataFrame,
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    of_a: DataFrame | None = None,
) -> DataFrame:
    """What ``compare`` finds in the pairs ``a, b`` with their whole sets ``set_a, set_b`` and the columns of ``of_a``.

    A set travels with each of its pairs, which takes far more disk than the sets themselves. So the
    pairs are compared in ``SLICES``, and each slice's shuffle files go before the next one starts.
    """
    spark = pairs.sparkSession
    pairs = stored(pairs, "pairs")
    found = scratch_path(spark, "compared-pairs")
    with _small_batches(spark), shuffles_dropped(spark):
        for i in range(SLICES):
            some = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(SLICES)) == i)
            for side in "ab":
                some = some.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
            if of_a is not None:
                some = some.join(of_a, "a")
            some.mapInArrow(compare, schema).write.mode("append").parquet(found)
    return spark.read.schema(schema).parquet(found)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket of shingles: whether it holds an odd number of them.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    bucket = (shingles >> np.uint64(32)).astype(np.int64) % (64 * PARITY_WORDS)
    odd = np.bincount(bucket, minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _common_differences(group: pa.Table) -> pa.Table:
    """Shingles in which several sets of a group differ from its leader ``a``, the most common ones last."""
    leader = group.column("a")[0].as_py()
    nodes, shingles = (group.column(c).to_pylist() for c in ("b", "shingles"))
    sets = {b: np.frombuffer(s, np.uint64) for b, s in zip(nodes, shingles, strict=True)}
    own = sets.pop(leader)
    differ = [np.setxor1d(own, other, assume_unique=True) for other in sets.values()]
    shingles, times = np.unique(np.concatenate([own[:0], *differ]), return_counts=True)
    shingles, times = shingles[times > 1], times[times > 1]
    common = shingles[np.argsort(times, kind="stable")].tobytes()
    return pa.table({"a": pa.array([leader], pa.int64()), "common": pa.array([common], pa.binary())})


def _common_last(differ: np.ndarray, common: np.ndarray) -> np.ndarray:
    """``differ`` with those in ``common`` at the end, in the order that they have there."""
    place = np.full(len(differ), -1)
    _, here, there = np.intersect1d(differ, common, assume_unique=True, return_indices=True)
    place[here] = there
    return differ[np.argsort(place, kind="stable")]


def _differences(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The first shingles that only one of leader and set has, the common ones of the group last.

    Among the others those of the set come before the leader's.
    """
    names = ["leader", "node", "part", "n", "d", *(f"parity{i}" for i in range(PARITY_WORDS)), "place", "shingle"]
    for batch in batches:
        rows, held = [], 0
        columns = (batch.column(c) for c in ("a", "b", "part", "set_a", "set_b", "common"))
        for a, b, part, *shingles in zip(*columns, strict=True):
            x, y, common = (np.frombuffer(s.as_py(), np.uint64) for s in shingles)
            differ = np.concatenate((np.setdiff1d(y, x, True), np.setdiff1d(x, y, True)))
            differ = _common_last(differ, common).view(np.int64)
            about = (a.as_py(), b.as_py(), part.as_py(), len(y), len(differ), *_parities(y))
            first = differ[: len(y) * (100 - percent) // percent + 1]
            rows.append([*(np.full(len(first), v, np.int64) for v in about), np.arange(len(first)), first])
            held += len(first)
            if held > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names)


def _alike(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs among sets ``b`` of one leader ``a`` that are in different parts.

    Linked sets of n shingles differ in at most k = n * (100 - percent) / percent of them,
    and so do their differences from the leader. With these in one order, the first k + 1 of
    the longer list and the first k / 2 + 1 of the shorter one have a shingle in common, if
    the lists have any. Differences that are common in the group come last. Most of them are due to the
    leader: where it has edits of its own, all other sets share these, and would all meet there. Any order finds
    the same links, so a few sets of each group are enough to tell which differences are common. The places of the
    first shared shingle also bound from below how much the sets differ, and so do their parities.
    """
    order = F.row_number().over(Window.partitionBy("a").orderBy("b"))
    some = crowds.where("a <> b").select("a", "b", order.alias("order")).where(F.col("order") <= SAMPLE).drop("order")
    some = some.unionByName(crowds.select("a", F.col("a").alias("b")).distinct()).join(sets.withColumnRenamed("node", "b"), "b")
    common = cut_lineage(some.groupBy("a").applyInArrow(_common_differences, "a bigint, common binary"))
    parities = [f"parity{i}" for i in range(PARITY_WORDS)]
    columns = ("leader", "node", "part", "n", "d", *parities, "place", "shingle")
    listed = _with_sets(
        crowds, sets, lambda batches: _differences(batches, percent), ", ".join(f"{c} bigint" for c in columns), common
    )
    shorter = listed.where(f"place * {2 * percent} <= n * {100 - percent}")
    longer = listed.select("leader", "shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "part", "n", "d", "place", *parities)])
    odd = " + ".join(f"bit_count({c} ^ {c}_b)" for c in parities)
    least = f"greatest(place + place_b + abs(d - place - d_b + place_b), {odd})"
    return (
        shorter.join(longer, ["leader", "shingle"])
        .where("part <> part_b and (d < d_b or d = d_b and node < node_b)")
        .where(f"{least} * {100 + percent} <= (n + n_b) * {100 - percent}")
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
        .distinct()
    )


def _without_crowded(postings: DataFrame, percent: int) -> DataFrame:
    """Let every set leave out its most crowded keys, as many as its band has spare ones for.

    Adds ``weight``: how many sets share the crowded keys of a set, in total.
    """
    bands = band_edges(percent, 10**9)
    spare = [band_layout(lo, hi - 1, percent).crowded for lo, hi in zip(bands, bands[1:], strict=False)][:256]
    crowds = postings.groupBy("key").agg(F.count("*").alias("crowd")).where(F.col("crowd") > CROWDED)
    band = F.col("key").bitwiseAND(F.lit(255)).cast("int")
    by_crowd = Window.partitionBy("node", band).orderBy(F.desc("crowd"), "key")
    return (
        postings.join(crowds, "key", "left")
        .withColumn("weight", F.coalesce(F.sum("crowd").over(Window.partitionBy("node")), F.lit(0)))
        .withColumn("rank", F.row_number().over(by_crowd))
        .where(F.col("crowd").isNull() | (F.col("rank") > F.element_at(F.lit(spare), band + 1)))
        .select("key", "node", "weight")
    )


def similar_documents(
    documents: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose ``size``-word shingle sets have ``percent`` % Jaccard similarity.

    Words are runs of anything but space and control characters 9 to 13, with A-Z in lower
    case. Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached by links, the document's own included. Null and blank
    texts have no shingles and link with nothing. Repeated rows stay, and link with each
    other; a null id is never a component's id unless nothing else is in it. Other columns
    of the input are ignored. Two different sets are taken as equal only if their 64-bit
    hashes agree.
    """
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    described, links = similar_sets(docs, size, percent)
    labels = connected_components(links)
    first = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    first = first.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = first.groupBy("component").agg(F.min("first").alias("component_id"))
    found = first.join(groups, "component").select("node", "component_id")
    return described.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, tables, "documents", ["doc_id", "text"]), size=3, percent=90)
