"""Sampling rates that bring a corpus to target weights, when domains are uncertain.

A document need not belong to one domain. A classifier learnt from labelled documents gives
each text a probability for every domain, and least squares finds rates, one per document,
with which the expected tokens of each domain meet their target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.session import cut_lineage
from staffcast.sources.tables import read_table

#: Characters that the classifier counts.
LETTERS = "aehiklnosuwyzäöüßéèêçñóí"


def _sum(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns)


def domain_posteriors(documents: DataFrame, domain: str, letters: str = LETTERS) -> tuple[DataFrame, list[str]]:
    """How likely each text is from each domain, by naive Bayes on letter counts.

    ``documents`` has ``doc_id``, ``text`` and the column ``domain``, of a few dozen values at
    most. The model is learnt from all rows whose domain is known. Returns ``doc_id``,
    ``tokens`` (words) and ``posterior``, an array in the order of the returned domain names.
    Texts without any of the letters get the prior. Rows without a domain are scored as well.
    If no row names a domain, as in an empty table, there are no domains to be likely.
    """
    size = F.length("lowered")
    counts = [(size - F.length(F.replace("lowered", F.lit(c), F.lit("")))).alias(f"c{i}") for i, c in enumerate(letters)]
    counted = cut_lineage(
        documents.select("doc_id", F.col(domain).alias("domain"), F.lower(F.coalesce("text", F.lit(""))).alias("lowered"))
        .select("doc_id", "domain", F.regexp_count("lowered", F.lit(r"\S+")).alias("tokens"), *counts)
    )
    names = [f"c{i}" for i in range(len(letters))]
    learnt = (
        counted.where("domain is not null")
        .groupBy("domain")
        .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in names])
        .orderBy("domain")
        .collect()
    )
    if not learnt:
        return counted.select("doc_id", "tokens", F.array().cast("array<double>").alias("posterior")), []
    logits = []
    for row in learnt:
        total = sum(row[c] + 1 for c in names)
        logits.append(log(row["n"]) + _sum([F.col(c) * log((row[c] + 1) / total) for c in names]))
    scored = counted.select("doc_id", "tokens", F.array(*logits).alias("logits"))
    odds = scored.select(
        "doc_id", "tokens", F.transform("logits", lambda x: F.exp(x - F.array_max("logits"))).alias("odds")
    )
    whole = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    posterior = F.transform("odds", lambda x: x / whole)
    return odds.select("doc_id", "tokens", posterior.alias("posterior")), [row["domain"] for row in learnt]


def fit_rates(
    soft: DataFrame, targets: Callable[[list[float]], list[float]], least: float = 0.0, steps: int = 25
) -> DataFrame:
    """Add ``rate`` to documents with ``tokens`` and ``posterior``.

    Projected gradient descent on the squared gaps between each domain's expected tokens, the
    sum of rate x tokens x posterior, and its target. ``targets`` gets the present tokens of
    each domain. Rates start at 1 and stay at ``least`` or above. Each step sums one number per
    domain over all documents; only these sums reach the driver.
    """
    soft = cut_lineage(soft)
    width = soft.select(F.max(F.size("posterior"))).first()[0] or 0
    share = [F.element_at("posterior", d + 1) for d in range(width)]

    def expected(rate: Column) -> list[float]:
        if not width:
            return []
        sums = soft.agg(*[F.sum(rate * F.col("tokens") * p).alias(f"d{d}") for d, p in enumerate(share)]).first()
        return [x or 0.0 for x in sums]

    rate = F.lit(1.0)
    present = expected(rate)
    wanted = targets(present)
    for _ in range(steps):
        gaps = [a - b for a, b in zip(expected(rate), wanted, strict=True)]
        if all(abs(gap) <= 1e-4 * max(sum(present), 1) for gap in gaps):
            break
        slopes = [gap / n if n else 0.0 for gap, n in zip(gaps, present, strict=True)]
        rate = F.greatest(F.lit(least), rate - _sum([p * slope for p, slope in zip(share, slopes, strict=True)]))
    return soft.withColumn("rate", rate)


def tempered(power: float, grow: bool = False) -> Callable[[list[float]], list[float]]:
    """Targets in proportion to present tokens ** ``power``: below 1, small domains gain.

    The total stays as it is; with ``grow``, no domain's target is below its present tokens.
    """

    def targets(present: list[float]) -> list[float]:
        raised = [n**power if n > 0 else 0.0 for n in present]
        if grow:
            scale = max((n / r for n, r in zip(present, raised, strict=True) if r), default=0.0)
        else:
            scale = sum(present) / (sum(raised) or 1.0)
        return [r * scale for r in raised]

    return targets


def weighted(domains: list[str], weights: Mapping[str, float]) -> Callable[[list[float]], list[float]]:
    """Targets with the given weights of each domain's tokens; domains not named get none."""
    total = sum(weights.get(d, 0.0) for d in domains) or 1.0
    return lambda present: [sum(present) * weights.get(d, 0.0) / total for d in domains]


def repeat_by_rate(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document ``rate`` times; the fraction decides by a hash of the id."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    times = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).select("doc_id", copies.alias("_copies"))
    return (
        documents.join(times, documents["doc_id"].eqNullSafe(times["doc_id"]))
        .drop(times["doc_id"])
        .withColumn("_copy", F.explode(F.expr("sequence(1, _copies)")))
        .where("_copies > 0")
        .drop("_copies", "_copy")
    )


def language_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Rates that even out the corpus's languages: targets follow tokens to the power 0.7.

    One row per document: ``doc_id``, ``tokens``, ``posterior`` (of the languages in
    alphabetical order) and ``rate``, how often to take the document. Without any language
    all rates are 1.
    """
    documents = read_table(spark, tables, "documents", ["doc_id", "text", "lang"]).select("doc_id", "text", "lang")
    soft, _ = domain_posteriors(documents, "lang")
    return fit_rates(soft, tempered(0.7))
