"""Finding secrets with a trigram index.

A regular expression that must contain certain words can only match texts that
hold the words' trigrams.  Each rule's trigrams form a Boolean query: all
trigrams of a word, for any of its words.  An inverted index lists, for every
trigram that some query uses, the texts that hold it; intersecting the lists
gives the texts worth a search, and only there is the expression run.  A rule
without such words is searched for in every text.

The index, the queries and the searches are Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.common import row_key, stored


@dataclass(frozen=True)
class Rule:
    """``words``: one of these is in every match, in either case; none: no such word.

    A match counts if capture group ``group`` has at least ``least`` characters.
    """

    kind: str
    pattern: str
    words: tuple[str, ...] = ()
    group: int = 0
    least: int = 1

    def trigrams(self) -> list[list[str]]:
        """For each word the trigrams that a text holding it must have."""
        return [sorted({w[i:i + 3] for i in range(len(w) - 2)}) for w in self.words]


# In the order in which kinds are listed.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ("password", "passwd", "secret", "token", "apikey", "api_key"), group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", ("akia",), least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", ("-----begin ",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", (".eyj",)),
    Rule("service_token", r"(?:gh[opsu]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,})",
         ("gho_", "ghp_", "ghs_", "ghu_", "xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-")),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\x20\x09-\x0D/:@]{1,100}:[^\x20\x09-\x0D/@]{1,100}@", ("://",)),
)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``row_key`` and the ``kinds`` of indexed rules that may match the text with that key."""
    queries = [(r.kind, word) for r in rules for word in r.trigrams()]
    trigrams = sorted({t for _, word in queries for t in word})
    held = F.filter(F.array(*[F.when(F.contains(F.lower("text"), F.lit(t)), F.lit(i))
                              for i, t in enumerate(trigrams)]), lambda t: t.isNotNull())
    # The inverted index: one posting for each trigram and text that holds it.
    index = stored(texts.select("row_key", F.explode(held).alias("trigram")), "trigrams")
    found = index.groupBy("row_key").agg(F.bit_or(F.expr("shiftleft(1L, trigram)")).alias("bits"))
    kinds = []
    for rule in rules:
        masks = [sum(1 << trigrams.index(t) for t in word) for word in rule.trigrams()]
        matches = reduce(Column.__or__, [F.col("bits").bitwiseAND(F.lit(m)) == m for m in masks])
        kinds.append(F.when(matches, F.lit(rule.kind)))
    return (found.select("row_key", F.filter(F.array(*kinds), lambda k: k.isNotNull()).alias("kinds"))
            .filter(F.size("kinds") > 0))


def spans(rule: Rule, text: Column) -> Column:
    """Leftmost non-overlapping matches that count, as ``(start, kind, end)`` in code points."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("found"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    # Walk over the text: each gap, then the match behind it.
    walked = F.aggregate(
        F.slice(parts, 1, F.greatest(F.size(matches), F.lit(1))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:string,end:int>>").alias("spans")),
        lambda done, part: _step(rule, done, part), lambda done: done["spans"])
    return F.when(F.regexp_like(text, pattern), walked).otherwise(
        F.array().cast("array<struct<start:int,kind:string,end:int>>"))


def _step(rule: Rule, done: Column, part: Column) -> Column:
    start = done["at"] + F.char_length(part["gap"])
    end = start + F.char_length(part["found"])
    span = F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"), end.alias("end"))
    counts = F.char_length(part["value"]) >= rule.least
    return F.struct(end.alias("at"), F.when(counts, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` per row: ``(start, order, kind, end)``, by start, then rule order.

    Positions count code points, ``end`` exclusive.  Null texts count as empty;
    repeated rows get equal results; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", row_key("doc_id", "text"))
    indexed = tuple(r for r in rules if r.words)
    possible = candidates(texts, indexed).withColumnRenamed("row_key", "_key")
    searched = texts.join(possible, F.col("row_key") == F.col("_key"), "left")
    found = []
    for order, rule in enumerate(rules):
        own = spans(rule, F.col("text"))
        if rule.words:
            own = F.when(F.array_contains("kinds", rule.kind), own)
        own = F.coalesce(own, F.array().cast("array<struct<start:int,kind:string,end:int>>"))
        found.append(F.transform(own, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return searched.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
