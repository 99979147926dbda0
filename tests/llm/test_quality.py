"""The quality classifier on held-out documents and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staffcast.llm.quality import EmbeddingSettings, fit_quality, quality_scores, score_quality, subwords

DOCS = "doc_id bigint, text string, score string"


def test_held_out_documents_are_told_apart(spark, sf001):
    scored = quality_scores(spark, sf001)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > 0.93
    assert held[held["quality"] == 0]["score"].mean() + 0.5 < held[held["quality"] == 1]["score"].mean()


def test_odd_rows_have_the_base_score(spark):
    # made-up texts: shouting is bad, plain words are good
    rows = [(i, " ".join(["QUITE LOUD!!" if i % 2 else "rather calm."] * (1 + i % 7)), "x") for i in range(200)]
    rows += [(900, None, "x"), (901, "", "x"), (902, " \n", "x"), (None, "calm words", "x"), (903, "calm " * 200_000, "x")]
    documents = spark.createDataFrame(rows, DOCS)
    labels = documents.select("doc_id", F.when(F.col("doc_id") < 200, 1 - F.col("doc_id") % 2).alias("quality"))
    settings = EmbeddingSettings(bits=12)
    found = score_quality(documents, fit_quality(documents, labels.union(labels), settings)).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert scores[900] == scores[901] == scores[902]
    assert max(scores[i] for i in range(1, 200, 2)) < 0.2 < 0.8 < min(scores[i] for i in range(0, 200, 2))


def test_without_labels_or_documents(spark):
    documents, labels = spark.createDataFrame([(1, "text", "x")], DOCS), spark.createDataFrame([], "doc_id bigint, quality int")
    model = fit_quality(documents, labels)
    assert score_quality(documents, model).first()["score"] == pytest.approx(0.5)
    assert score_quality(documents.limit(0), model).count() == 0


def test_repeated_words_share_a_feature():
    settings = EmbeddingSettings(characters=())
    first, second = (set(subwords(text, settings)) for text in ("one one", "two two"))
    assert len(first & second) == 1
