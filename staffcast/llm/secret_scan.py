"""Search for secrets with regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams that every match must
hold. Postings say which texts hold which of these trigrams; intersecting them leaves few
candidates, and only those are searched with the expression itself. A rule whose
expression has no such trigram is run on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as regex_codes
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.session import stored
from staffcast.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret if its group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False

    @property
    def regex(self) -> str:
        return f"(?i){self.pattern}" if self.ignore_case else self.pattern


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # A run that is too short can't hold a long one, so the length may stand in the pattern.
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)
#: Beyond the three basic kinds.
MORE_RULES = (Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),)

_GAP = "\0"


def literal_runs(tree: Sequence) -> list[str]:
    """Texts of which every match holds one, with a gap wherever the characters are open."""
    found = [""]
    for code, value in tree:
        if code is regex_codes.LITERAL:
            parts = [chr(value)]
        elif code is regex_codes.SUBPATTERN:
            parts = literal_runs(value[-1])
        elif code is regex_codes.BRANCH:
            parts = [run for branch in value[1] for run in literal_runs(branch)]
        elif code in (regex_codes.MAX_REPEAT, regex_codes.MIN_REPEAT) and value[0] > 0:
            parts = [run + _GAP for run in literal_runs(value[2])]
        else:
            parts = [_GAP]
        found = [a + b for a in found for b in parts]
        if len(found) > 100:
            return [_GAP]
    return found


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams: a match holds all of at least one set. None: no such query."""
    sets = [
        {run[i : i + 3] for run in text.lower().split(_GAP) for i in range(len(run) - 2)}
        for text in literal_runs(regex_parser.parse(pattern))
    ]
    return sets if all(sets) else None


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``key`` and ``kinds``: for each text, the rules whose trigram queries its postings meet.

    ``texts`` has ``key`` and ``text``. Only trigrams that some rule asks for are indexed.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted({gram for query in queries.values() for grams in query for gram in grams})
    lowered = texts.select("key", F.lower("text").alias("lowered"))
    postings = lowered.select(
        "key",
        F.explode(F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in wanted]))).alias("gram"),
    )
    held = postings.groupBy("key").agg(F.collect_set("gram").alias("grams"))

    def meets(query: list[set[str]]) -> Column:
        return reduce(
            Column.__or__,
            [F.size(F.array_intersect("grams", F.lit(sorted(grams)))) == len(grams) for grams in query],
        )

    kinds = F.array_compact(F.array(*[F.when(meets(query), F.lit(kind)) for kind, query in queries.items()]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(rule: Rule, place: int) -> Column:
    """Spans of the column ``text`` that the rule finds: structs of start, place, kind and end.

    Matches are taken from left to right without overlap. The text is also split at the
    matches, so that the lengths of both kinds of pieces give the positions.
    """
    pattern = F.lit(rule.regex)
    pieces = F.arrays_zip(
        F.split("text", rule.regex, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    kind = "struct<start:int,place:int,kind:string,stop:int>"
    none = F.lit(None).cast(f"array<{kind}>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), stop.alias("stop"))
        long_enough = F.coalesce(F.length(piece["value"]) >= rule.least, F.lit(False))
        return F.struct(
            stop.alias("at"),
            F.when(long_enough, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast(f"array<{kind}>")).alias("found"))
    return F.aggregate(pieces, begin, step, lambda state: state["found"])


def scan_secrets(documents: DataFrame, rules: Sequence[Rule] = (*RULES, *MORE_RULES)) -> DataFrame:
    """Add ``spans`` to every row: what the rules find in its whole ``text``, by position.

    A span is a struct of ``start``, ``place`` (of its rule in ``rules``), ``kind`` and
    ``stop``, in characters. Null and empty texts have none. A column that is already called
    ``spans`` is replaced.
    """
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    texts = documents.drop("spans", "_key", "_kinds").withColumn("_key", F.xxhash64("text"))
    found = stored(candidates(texts.select(F.col("_key").alias("key"), "text"), indexed), "secret-candidates")
    marked = texts.join(found.select(F.col("key").alias("_key"), F.col("kinds").alias("_kinds")), "_key", "left")
    nothing = F.lit(None)
    spans = [
        F.when(
            F.array_contains("_kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.regex),
            rule_spans(rule, place),
        ).otherwise(nothing)
        for place, rule in enumerate(rules)
    ]
    return marked.withColumn("spans", F.array_sort(F.flatten(F.array_compact(F.array(*spans))))).drop("_key", "_kinds")


def mask_secrets(documents: DataFrame, rules: Sequence[Rule] = (*RULES, *MORE_RULES), mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; all rows and columns stay."""

    def step(state: Column, span: Column) -> Column:
        start = F.greatest(span["start"], state["at"])
        kept = F.substring("text", state["at"] + 1, start - state["at"])
        return F.when(span["stop"] <= state["at"], state).otherwise(
            F.struct(
                span["stop"].alias("at"),
                F.concat(state["done"], kept, F.when(span["start"] >= state["at"], F.lit(mask)).otherwise("")).alias("done"),
            )
        )

    masked = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        step,
        lambda state: F.concat(state["done"], F.substring("text", state["at"] + 1, F.length("text"))),
    )
    scanned = scan_secrets(documents, rules)
    return scanned.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).drop("spans")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """What secrets each document holds and where.

    One row per document: the numbers of key assignments, access keys and long hex strings,
    ``base_sha256`` as a digest of their ``kind:start:end`` list, and ``spans``, the list of
    all spans found.
    """
    documents = read_table(spark, tables, "documents", ["doc_id", "text"]).select("doc_id", "text")

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
        )

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    basic = F.filter("spans", lambda s: s["place"] < len(RULES))
    return scan_secrets(documents).select(
        "doc_id",
        *[number(rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
