"""Removal of passages that repeat across a corpus.

Each run of consecutive sentences is hashed. Where a run occurs again, in another text or
further down the same one, the sentences of all occurrences but the first are removed. Long
sentences are compared word by word, so a passage is found wherever in them it begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.words import mix, words
from staffcast.session import stored
from staffcast.sources.tables import read_table

#: In sentences with more words than this, each word is a part of its own.
LONGEST = 20
#: Bits of the filter that spares texts without repeats a shuffle (8 MB, whatever the input).
FILTER_BITS = 26
_ODD = 0x9E3779B97F4A7C15
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))


def parts(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """The words' hashes; first word, first byte and sentence of each part; and the text's bytes.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, or at a line break. It is
    one part, or as many as it has words if these are more than ``LONGEST``. Hashes take A-Z in
    lower case.
    """
    data = (text or "").encode("utf-8", "replace")
    hashes, starts, stops = words(text)
    n = len(hashes)
    if not n:
        return hashes, starts, starts, starts, data
    raw = np.frombuffer(data, np.uint8)
    breaks = np.flatnonzero(raw == 10)
    begins = np.ones(n, bool)
    lines = np.searchsorted(breaks, starts)
    begins[1:] = _ENDS[raw[stops[:-1] - 1]] | (lines[1:] != lines[:-1])
    sentence = np.cumsum(begins) - 1
    first = np.flatnonzero(begins | (np.bincount(sentence) > LONGEST)[sentence])
    return hashes, first, starts[first], sentence[first], data


def runs(hashes: np.ndarray, begins: np.ndarray, least_parts: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first part and end of the shortest runs from and up to each part, in order of place.

    A run has ``least_parts`` or more and ``least_words`` words or more. The runs that start in
    a repeated passage cover it but for its last parts; the run that ends with it has those.
    """
    n = len(begins)
    upto = np.append(begins, len(hashes))
    place = np.arange(n)
    stop = np.maximum(np.searchsorted(upto, upto[:-1] + least_words), place + least_parts)
    first = np.minimum(np.searchsorted(upto, upto[1:] - least_words, "right") - 1, place + 1 - least_parts)
    back = first >= 0
    back[back] = stop[first[back]] != place[back] + 1  # the others are listed already
    first, stop = np.concatenate((place[stop <= n], first[back])), np.concatenate((stop[stop <= n], place[back] + 1))
    order = np.argsort((first << 32) + stop, kind="stable")
    first, stop = first[order], stop[order]
    # Sums of hashes times powers of an odd number: a difference of two, shifted back, is a run's hash.
    power, inverse = _powers(len(hashes))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power)))
    return mix((sums[upto[stop]] - sums[upto[first]]) * inverse[upto[first]]), first, stop


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, x, np.uint64))))[:n] for x in (_ODD, pow(_ODD, -1, 2**64)))


def _listed(batches: Iterator[pa.RecordBatch], least_sentences: int, least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        listed, held = [], 0
        for doc, version, text in zip(*(batch.column(c) for c in ("doc_id", "version", "text")), strict=True):
            doc, version = doc.as_py(), version.as_py()
            if doc is not None:
                hashes, begins, *_ = parts(text.as_py())
                value, *_ = runs(hashes, begins, least_sentences, least_words)
                listed.append((value.view(np.int64), np.full(len(value), doc), (version << 32) + np.arange(len(value))))
                held += len(value)
            if held > 200_000:
                yield _batch(listed)
                listed, held = [], 0
        if held:
            yield _batch(listed)


def _batch(listed: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*listed, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["run", "doc_id", "nth"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by run, document and place: all but the first of each run."""
    run = doc = nth = None
    for batch in batches:
        if not batch.num_rows:
            continue
        runs_, docs, nths = (batch.column(i).to_numpy() for i in range(3))
        new = np.concatenate(([run is None or runs_[0] != run], runs_[1:] != runs_[:-1]))
        heads = np.flatnonzero(new)
        at = np.searchsorted(heads, np.arange(len(runs_)), "right") - 1
        if len(heads):
            of_doc = np.where(at >= 0, docs[heads[np.maximum(at, 0)]], -1 if doc is None else doc)
            of_nth = np.where(at >= 0, nths[heads[np.maximum(at, 0)]], -1 if nth is None else nth)
            doc_, nth_ = docs[heads[-1]], nths[heads[-1]]
        else:
            of_doc, of_nth = np.full(len(docs), doc), np.full(len(docs), nth)
            doc_, nth_ = doc, nth
        run, doc, nth = runs_[-1], doc_, nth_
        later = (docs != of_doc) | (nths != of_nth)
        yield batch.select(["doc_id", "nth"]).filter(pa.array(later))


def _cut(batches: Iterator[pa.RecordBatch], least_sentences: int, least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, repeated in zip(batch.column("text"), batch.column("repeated"), strict=True):
            text, repeated = text.as_py(), repeated.as_py()
            if not repeated:
                texts.append(text)
                removed.append(0)
                continue
            hashes, begins, starts, sentence, data = parts(text)
            _, first, stop = runs(hashes, begins, least_sentences, least_words)
            n = len(starts) + 1
            covered = np.bincount(first[repeated], minlength=n) - np.bincount(stop[repeated], minlength=n)
            gone = np.cumsum(covered)[:-1] > 0
            edges = np.append(starts, len(data))
            turns = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True]))))
            kept = [data[edges[i] : edges[j]] for i, j in zip(turns[::2], turns[1::2], strict=True)]
            texts.append(b"".join(kept).decode("utf-8").strip())
            removed.append(len(np.unique(sentence[gone])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_removed"],
        )


def remove_repeated_passages(documents: DataFrame, least_sentences: int = 2, least_words: int = 25) -> DataFrame:
    """Cut every passage that occurred before, in order of ``doc_id`` and place in the text.

    ``documents`` has ``doc_id`` and ``text``. Returns ``doc_id``, the ``text`` that is left
    and ``n_removed``, its number of sentences that were removed in whole or, if they have more
    than ``LONGEST`` words, in part; there each word counts towards ``least_sentences``. A text of which nothing is left is
    empty; a null text stays null. Rows with a null id are neither compared nor changed. Rows
    that repeat an id and a text count as one document; texts that share an id are compared
    like others, in an order of their own.
    """
    # the version tells apart texts with one id; it shares a number with the place of a run
    docs = documents.select("doc_id", "text", F.shiftrightunsigned(F.xxhash64("text"), 33).alias("version"))
    later = (
        docs.mapInArrow(
            lambda batches: _listed(batches, least_sentences, least_words), "run bigint, doc_id bigint, nth bigint"
        )
        .repartition("run")
        .sortWithinPartitions("run", "doc_id", "nth")
        .mapInArrow(_later, "doc_id bigint, nth bigint")
    )
    repeated = stored(
        later.groupBy("doc_id", F.shiftright("nth", 32).alias("version")).agg(
            F.collect_set(F.col("nth").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("repeated")
        ),
        "repeated-runs",
    )
    maybe = _among(repeated)(F.xxhash64("doc_id", "version"))
    cut = (
        docs.where(maybe)
        .join(repeated, ["doc_id", "version"], "left")
        .mapInArrow(lambda batches: _cut(batches, least_sentences, least_words), "doc_id bigint, text string, n_removed bigint")
    )
    return docs.where(~maybe).select("doc_id", "text", F.lit(0).cast("bigint").alias("n_removed")).unionByName(cut)


def _among(repeated: DataFrame) -> Callable[[Column], Column]:
    """A test whether a text, named by a hash of its id and version, may be in ``repeated``.

    It is a bitmap of fixed size, so it may say yes for others too, but never no for one of them.
    """
    named = repeated.select(F.xxhash64("doc_id", "version").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("bit"))
    bytes_ = (
        named.select(F.shiftright("bit", 3).alias("byte"), F.expr("shiftleft(1, cast(bit & 7 as int))").alias("bits"))
        .groupBy("byte")
        .agg(F.bit_or("bits").alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bitmap[bytes_["byte"].to_numpy(np.int64)] = bytes_["bits"].to_numpy(np.uint8)

    @F.pandas_udf("boolean")
    def may_be(name: pd.Series) -> pd.Series:
        bit = name.to_numpy(np.int64) & ((1 << FILTER_BITS) - 1)
        return pd.Series(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1)

    return may_be


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without passages of 25 words or more that occurred earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, tables, "documents", ["doc_id", "text"]))
