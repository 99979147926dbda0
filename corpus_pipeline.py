"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables)``, where ``docs`` is what its predecessor kept and
``tables`` the folder with the other tables. All but the last return the columns of
``docs``, extra ones included, whatever their names. Null and empty texts pass all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.jaccard_join import similar_documents
from staffcast.llm.mixing import domain_posteriors, fit_rates, repeat_by_rate, tempered
from staffcast.llm.packing import pack_sequences, with_word_counts
from staffcast.llm.secret_scan import mask_secrets
from staffcast.llm.toxicity import fit_toxicity, held_out, score_toxicity
from staffcast.session import stored
from staffcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that score 0.5 or more for toxicity. Without any label all stay."""
    labels = read_table(spark, tables, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model).where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    The one with the smallest id stays. Rows that repeat an id and a text are one document; an id with
    several texts is several. Blank documents, and those without an id, are not copies of each other.
    """
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    named = keyed.where("doc_id is not null")
    groups = similar_documents(named.select(F.col("key").alias("doc_id"), "text"), size=5, percent=80)
    members = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("key")).agg(
        F.min("component_id").alias("group"), F.count("*").alias("times")
    )
    members = stored(members.join(named.select("key", "doc_id").distinct(), "key"), "near-copies")
    first = members.groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    firsts = members.join(first, "group").withColumn("stays", F.col("key") == F.col("first.key"))
    changed = stored(firsts.where("not stays or times > 1").select("key", "stays"), "changed-documents")
    once = keyed.join(changed.where("stays"), "key", "left_semi").dropDuplicates(["key"])
    others = keyed.where("doc_id is null").unionByName(named.join(changed, "key", "left_anti"))
    return others.unionByName(once).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts by a mask; ``n_chars`` follows."""
    masked = mask_secrets(docs.select(F.struct("*").alias("row"), "text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return masked.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents of smaller languages, until tokens follow their old share to the power 0.7.

    Every document stays at least once. Without any language all stay as they are.
    """
    soft, _ = domain_posteriors(docs, "lang")
    return repeat_by_rate(docs, fit_rates(soft, tempered(0.7, grow=True), least=1.0)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place the documents in sequences of 512 to 8,192 words."""
    return pack_sequences(with_word_counts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang", "source", "n_chars"])
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs
