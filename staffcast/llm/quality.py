"""Quality scores from word and character n-gram vectors that are learnt with the classifier.

Each word, word pair and run of characters has a vector, shared by all that fall in the same
hash bucket. A document is the mean of its vectors, and a softmax layer turns it into class
probabilities. Vectors and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.toxicity import held_out
from staffcast.llm.words import mix, ngrams, word_hashes
from staffcast.sources.tables import read_table


@dataclass(frozen=True)
class EmbeddingSettings:
    """``max_documents`` bounds the labelled rows that are learnt from, chosen by hash."""

    max_documents: int = 8_000
    epochs: int = 8
    rate: float = 0.5
    dimensions: int = 16
    bits: int = 18
    characters: tuple[int, ...] = (2, 3, 4)
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    """The class scores that each bucket adds to a document, and those of a document without text.

    Averaging and the layer after it are linear, so a bucket's vector is needed only through
    the layer.
    """

    buckets: np.ndarray
    bias: np.ndarray
    settings: EmbeddingSettings


def subwords(text: str | None, s: EmbeddingSettings) -> np.ndarray:
    """Buckets of all words, word pairs and character runs of a whole text, repeats included.

    A word that repeats the one before it counts as a special word, the same for all words.
    Characters keep their case; white space is one blank.
    """
    words = word_hashes(text)
    if not len(words):
        return np.empty(0, np.int64)
    words[1:][words[1:] == words[:-1]] = 1
    data = np.frombuffer((" " + text + " ").encode("utf-8", "replace"), np.uint8)
    data = np.where((data >= 9) & (data <= 13), 32, data).astype(np.uint32)
    grams = [(gram >> np.uint64(64 - s.bits)).astype(np.int64) for gram in (mix(words), ngrams(words, (0, 1)))]
    for size in s.characters:
        total = np.full(max(0, len(data) - size + 1), size, np.uint32)
        for i in range(size):
            total = (total ^ data[i : i + len(total)]) * np.uint32(0x01000193)
        total ^= total >> np.uint32(15)
        grams.append((total * np.uint32(0x85EBCA6B) >> np.uint32(32 - s.bits)).astype(np.int64))
    return np.concatenate(grams)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Class probabilities of class scores, the last axis."""
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[str | None], labels: np.ndarray, s: EmbeddingSettings) -> QualityModel:
    """Stochastic gradient descent, one document a step, with a falling rate."""
    rng = np.random.default_rng(s.seed)
    vectors = rng.normal(0, 0.1, (1 << s.bits, s.dimensions)).astype(np.float32)
    classes = int(labels.max(initial=1)) + 1
    layer, bias = np.zeros((s.dimensions, classes), np.float32), np.zeros(classes, np.float32)
    rows = []
    for text in texts:
        buckets, times = np.unique(subwords(text, s), return_counts=True)
        rows.append((buckets.astype(np.int32), (times / max(1, times.sum())).astype(np.float32)))
    steps, step = s.epochs * len(rows), 0
    for _ in range(s.epochs):
        for i in rng.permutation(len(rows)):
            buckets, shares = rows[i]
            rate = np.float32(s.rate * (1 - step / steps))
            mean = shares @ vectors[buckets]
            error = softmax(mean @ layer + bias)
            error[labels[i]] -= 1
            # a vector's share of the mean shrinks with the text; the root keeps long texts from learning slowly
            vectors[buckets] -= np.outer(rate * np.sqrt(np.float32(len(buckets))) * shares, layer @ error)
            layer -= rate * np.outer(mean, error)
            bias -= rate * error
            step += 1
    return QualityModel(vectors @ layer, bias, s)


def fit_quality(documents: DataFrame, labels: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()) -> QualityModel:
    """Learn from labelled documents.

    ``documents`` has ``doc_id, text``; ``labels`` has ``doc_id`` and ``quality``, a class from 0 on.
    Rows with a null id or label are left out, and of repeated labels the highest counts. Without
    any labelled document the model finds both classes equally likely for every text.
    """
    s = settings
    chosen = (
        labels.where("doc_id is not null and quality >= 0")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(s.max_documents)
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id"], kind="stable")
        model = train(rows["text"].tolist(), rows["quality"].to_numpy(np.int64), s)
        return pd.DataFrame({"buckets": [model.buckets.tobytes()], "bias": [model.bias.tobytes()]})

    # at most max_documents ids, so the broadcast has a fixed bound; so have the rows, should ids repeat
    fitted = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("order", F.xxhash64("doc_id", "text"))
        .orderBy("order", "doc_id")
        .limit(s.max_documents)
        .groupBy()
        .applyInPandas(fit, "buckets binary, bias binary")
        .first()
    )
    if fitted is None:
        return QualityModel(np.zeros((1 << s.bits, 2), np.float32), np.zeros(2, np.float32), s)
    bias = np.frombuffer(fitted["bias"], np.float32)
    return QualityModel(np.frombuffer(fitted["buckets"], np.float32).reshape(-1, len(bias)), bias, s)


def score_quality(documents: DataFrame, model: QualityModel, wanted: int = 1) -> DataFrame:
    """Add ``score``, the probability of class ``wanted``, to every row from its whole ``text``.

    A column of that name is replaced. Null and blank texts get the score of a text that tells nothing.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.tile(model.bias.astype(float), (len(texts), 1))
            for row, text in enumerate(texts):
                if len(buckets := subwords(text, model.settings)):
                    found[row] += model.buckets[buckets].mean(axis=0, dtype=float)
            yield pd.Series(softmax(found)[:, wanted])

    return documents.withColumn("score", score("text"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model learnt from labelled ones outside the held-out fifth.

    One row per document: ``doc_id, held_out, score, predicted``. The classes are uneven, most
    documents are good, so those of score 0.3 or more are predicted to be.
    """
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables, "labels", ["doc_id", "quality"])
    model = fit_quality(documents, labels.where(~held_out()))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
