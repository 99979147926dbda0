"""The corpus pipeline, stage by stage and as a whole, on made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, score string"
HUGE = 2**60 + 1


def _words(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    copy = _words(1)
    texts = [
        (1, copy), (2, copy + " end"), (2, _words(2)), (2, _words(2)), (3, None), (4, ""), (5, " "),
        (None, copy), (None, None), (HUGE, _words(3)), (6, "my password = hunter2hunter2 " + _words(4)),
    ]
    rows = [(i, t, "en" if n % 3 else "fr", "web", len(t or ""), "kept", f"row {n}") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _places(rows) -> list[str]:
    return sorted((r["score"] for r in rows.collect()), key=lambda s: int(s.split()[1]))


def test_without_labels_no_document_is_toxic(spark, docs, tables):
    kept = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert kept.schema == docs.schema and _places(kept) == _places(docs)


def test_near_copies_keep_each_text_once(spark, docs, tables):
    kept = corpus_pipeline.drop_near_copies(spark, docs, tables)
    assert kept.columns == docs.columns
    # the copy under id 2 goes, the other text of id 2 stays once
    rows = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert kept.count() == docs.count() - 2
    assert rows == {(r["doc_id"], r["text"]) for r in docs.collect()} - {(2, _words(1) + " end")}


def test_secrets_are_masked_beside_columns_of_any_name(spark, docs, tables):
    hidden = corpus_pipeline.hide_secrets(spark, docs, tables)
    assert hidden.columns == docs.columns and _places(hidden) == _places(docs)
    row = hidden.where("doc_id = 6").first()
    assert "hunter2" not in row["text"] and row["n_chars"] == len(row["text"]) and row["spans"] == "kept"


def test_languages_are_mixed_without_losses(spark, docs, tables):
    mixed = corpus_pipeline.mix_languages(spark, docs, tables)
    assert mixed.columns == docs.columns and set(_places(mixed)) == set(_places(docs))


def test_packing_keeps_large_ids_beside_nulls(spark, docs, tables):
    packed = corpus_pipeline.pack(spark, docs.coalesce(1), tables)
    assert HUGE in {r["doc_id"] for r in packed.collect()}
    assert packed.count() == docs.count()


def test_whole_pipeline_and_empty_tables(spark, tables, tmp_path):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_copies", "secrets", "mixing", "packing"]
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.collect()} == {1, 2, 3, 4, 5, 6, HUGE, None}
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
