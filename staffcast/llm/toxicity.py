"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained with FTRL-proximal updates: each weight has
its own learning rate, and an L1 penalty keeps a weight at zero until the evidence for it
is worth it. What remains is a few hundred numbers, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.words import ALPHANUMERIC, ngrams, word_hashes
from staffcast.sources.tables import read_table


@dataclass(frozen=True)
class FtrlSettings:
    """``max_documents`` bounds the labelled rows that are learnt from, chosen by hash."""

    max_documents: int = 20_000
    shard_documents: int = 5_000
    epochs: int = 4
    bits: int = 20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0


def features(text: str | None, bits: int) -> np.ndarray:
    """Buckets of the words, word pairs and pairs around one skipped word of a whole text."""
    hashes = word_hashes(text, ALPHANUMERIC)
    grams = np.concatenate((hashes, ngrams(hashes, (0, 1)), ngrams(hashes, (0, 2))))
    return (grams >> np.uint64(64 - bits)).astype(np.int64)


def train_shard(texts: list[str | None], labels: np.ndarray, s: FtrlSettings) -> np.ndarray:
    """FTRL-proximal over one shard; bucket 2**bits is the bias, which has no L1 penalty."""
    z, n = np.zeros((1 << s.bits) + 1), np.zeros((1 << s.bits) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.sign(z[at]) * np.maximum(np.abs(z[at]) - s.l1, 0)
        return -over / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    def bias() -> float:
        return -z[-1] / ((s.beta + np.sqrt(n[-1])) / s.alpha)

    rows = [np.unique(features(text, s.bits)) for text in texts]
    for _ in range(s.epochs):
        for at, label in zip(rows, labels, strict=True):
            w, b = weights(at), bias()
            error = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35))) - label
            squared = error * error
            z[at] += error - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / s.alpha * w
            n[at] += squared
            z[-1] += error - (np.sqrt(n[-1] + squared) - np.sqrt(n[-1])) / s.alpha * b
            n[-1] += squared
    final = weights(slice(None))
    final[-1] = bias()
    return final


def fit_toxicity(documents: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()) -> pd.DataFrame:
    """Learn from labelled documents; returns the nonzero weights as ``bucket, weight``.

    ``documents`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic``. Rows with a null id
    or label are left out, and of repeated labels the highest counts. Shards are trained
    side by side and their weights averaged.
    """
    s = settings
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(s.max_documents)
    )
    shards = max(1, -(-chosen.count() // s.shard_documents))
    shard = F.pmod(F.xxhash64(F.lit("shard"), "doc_id"), F.lit(shards))

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id"], kind="stable")
        w = train_shard(rows["text"].tolist(), rows["toxic"].to_numpy(float), s)
        held = np.flatnonzero(w)
        return pd.DataFrame({"bucket": held, "weight": w[held]})

    # at most max_documents ids, so the broadcast has a fixed bound
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return (
        rows.withColumn("shard", shard)
        .withColumn("order", F.xxhash64(F.lit("order"), "doc_id"))
        .groupBy("shard")
        .applyInPandas(train, "bucket bigint, weight double")
        .groupBy("bucket")
        .agg((F.sum("weight") / shards).alias("weight"))
        .orderBy("bucket")
        .toPandas()
    )


def score_toxicity(documents: DataFrame, model: pd.DataFrame, bits: int = FtrlSettings.bits) -> DataFrame:
    """Add ``score`` to every row, from its whole ``text``; without words it is the base rate.

    A model without weights, as learnt from no labels, knows of no toxic text: all scores are 0.
    """
    if model.empty:
        return documents.withColumn("score", F.lit(0.0))
    buckets, values = model["bucket"].to_numpy(np.int64), model["weight"].to_numpy(float)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = np.zeros((1 << bits) + 1)
        w[buckets] = values
        for texts in batches:
            found = (features(text, bits) for text in texts)
            sums = np.array([w[np.unique(at[w[at] != 0])].sum() + w[-1] for at in found])
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return documents.withColumn("score", score("text"))


def held_out() -> F.Column:
    """Documents that no model learns from: a fifth of all, by checksum of the id; null ids too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model learnt from labelled ones outside the held-out fifth.

    One row per document: ``doc_id, held_out, score, predicted``. Null and empty texts get
    the score of a text without any telling word. Without any label all scores are 0.
    """
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(documents, labels.where(~held_out()))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
