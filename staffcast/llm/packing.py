"""Packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from operator import neg

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Pieces that are packed together; more would hardly fill the sequences better.
BLOCK = 20_000


def room_left(gap: int, sizes: Sequence[int], upto: Sequence[int], at: int) -> int:
    """What remains of ``gap`` once pieces from place ``at`` on fill it, always the largest that fits.

    ``sizes`` falls, and ``upto`` has the sum of the sizes before each place.
    """
    while gap and (at := bisect_left(sizes, -gap, at, key=neg)) < len(sizes):
        stop = bisect_right(upto, upto[at] + gap, at) - 1
        gap -= upto[stop] - upto[at]
        at = stop
    return gap


def pack_block(
    sizes: Sequence[int], lengths: Sequence[int], overhead: int, doubling: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each piece its bin, its offset there, and the bin's final length.

    A piece goes where it leaves the least room. Where it fits nowhere, a bin is opened with
    the length that costs least for each token it will hold, judged by how well the pieces that
    are left can fill it. In the end each bin shrinks to the shortest permitted length that holds it.
    """
    lengths = sorted(lengths)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []
    capacity: list[int] = []
    order = np.argsort(-np.asarray(sizes), kind="stable")
    falling = np.asarray(sizes, np.int64)[order]
    upto, falling = [0, *np.cumsum(falling).tolist()], falling.tolist()

    def price(length: int, place: int) -> float:
        held = length - room_left(length - falling[place], falling, upto, place + 1)
        return (overhead + length + length * length / doubling) / held

    for place, i in enumerate(order):
        size = falling[place]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            b = len(capacity)
            free = min((n for n in lengths if n >= size), key=lambda n: price(n, place))
            capacity.append(free)
        bins[i], offsets[i] = b, capacity[b] - free
        if free > size:
            insort(room, (free - size, b))
    used = np.zeros(len(capacity), np.int64)
    np.add.at(used, bins, np.asarray(sizes, np.int64))
    final = np.asarray(lengths)[np.searchsorted(lengths, used)]
    return bins, offsets, final[bins]


def pack_sequences(
    documents: DataFrame,
    tokens: str = "tokens",
    lengths: Sequence[int] = LENGTHS,
    overhead: int = 64,
    doubling: int = 16_384,
) -> DataFrame:
    """Place documents of ``tokens`` tokens into sequences of the permitted ``lengths``.

    ``documents`` has ``doc_id`` and the token count. A document longer than the longest
    sequence is cut into pieces. Returns one row per piece: ``doc_id, piece, first_token,
    n_tokens, bin_id, bin_length, bin_offset``. Documents with no tokens, or a null count,
    have one row whose bin columns are null.

    A sequence of n tokens, filled or not, is taken to cost ``n + n * n / doubling + overhead``
    in training: attention makes long ones dearer, and each has a fixed cost. Lengths are
    chosen to keep the cost of a document's token low.

    Each task packs the rows that it reads in blocks, so nothing is shuffled, memory is
    bounded, and no key can be hot. A task that is run again gives the same bins, as long as
    its input comes in the same order.
    """
    longest, lengths = max(lengths), tuple(lengths)
    count = F.greatest(F.coalesce(F.col(tokens).cast("bigint"), F.lit(0)), F.lit(0))
    pieces = documents.select("doc_id", count.alias("_all")).select(
        "doc_id", "_all", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.expr(f"(_all - 1) div {longest}")))).alias("piece")
    )
    pieces = pieces.select(
        F.col("doc_id").cast("string").alias("doc_id"),  # large ids beside nulls would lose digits in pandas
        "piece",
        (F.col("piece") * longest).alias("first_token"),
        F.least(F.lit(longest), F.col("_all") - F.col("piece") * longest).alias("n_tokens"),
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = TaskContext.get().partitionId() << 36
        waiting: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            nonlocal opened
            rows = pd.concat(waiting, ignore_index=True)
            full = rows["n_tokens"].to_numpy() > 0
            bins, offsets, final = pack_block(rows["n_tokens"].to_numpy()[full], lengths, overhead, doubling)
            for name, values in (("bin_id", bins + opened), ("bin_length", final), ("bin_offset", offsets)):
                column = pd.array([pd.NA] * len(rows), dtype="Int64")
                column[full] = values
                rows[name] = column
            opened += int(bins.max(initial=-1)) + 1
            waiting.clear()
            return rows

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK:
                yield packed()
        if waiting:
            yield packed()

    packed_pieces = pieces.mapInPandas(
        pack,
        "doc_id string, piece bigint, first_token bigint, n_tokens bigint, "
        "bin_id bigint, bin_length bigint, bin_offset bigint",
    )
    return packed_pieces.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def with_word_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the number of words of each text as ``tokens``."""
    return documents.select("doc_id", F.regexp_count("text", F.lit(r"\S+")).alias("tokens"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8,192 words."""
    return pack_sequences(with_word_counts(read_table(spark, tables, "documents", ["doc_id", "text"])))
