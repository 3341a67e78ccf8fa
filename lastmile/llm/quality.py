"""Quality rules: fixed limits, then robust outliers per language and source.

Every text is described by a few shares (symbols, capitals, repeated words,
...), transformed so that ordinary texts scatter about evenly.  For each
language and source a minimum-covariance-determinant estimate finds the centre
and spread of the tightest ``SUPPORT`` of its texts; texts whose Mahalanobis
distance from it is extreme are rejected.  The estimate is refined by
concentration steps.  Each step is an aggregate over all rows: distances, their
``SUPPORT`` quantile, then mean and covariance of the rows within it.  Estimates
are a table with a row for each group, so their number has no bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.common import keep_rows, row_key, shingle_hashes, stored, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SUPPORT = 0.75          # share of a group's texts that its estimate rests on
STEPS = 5               # concentration steps
# Squared distance, in units of a group's median squared distance, above which a text is rejected.
MAX_DISTANCE = 30.0
# Texts that a language and source needs for an estimate of its own, whatever the size of the corpus.
MIN_GROUP_ROWS = 100

FEATURES = ["symbols", "capitals", "digits", "punctuation", "duplicate_lines", "repeated_words", "word_length",
            "distinct_words"]
# Least standard deviation taken for each feature: many shares are exactly zero in
# most texts, and a spread of zero would reject every text that has any.
MIN_SPREAD = np.array([0.08, 0.06, 0.06, 0.06, 0.15, 0.12, 0.10, 0.10])
STATS = T.StructType([T.StructField(n, T.LongType()) for n in
                      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                     + [T.StructField("features", T.ArrayType(T.DoubleType()))])


def text_stats(text: str | None) -> tuple:
    """Counts of one text and its feature vector (null and empty texts: zeros)."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    dup_lines = len(lines) - len(set(lines))
    repeated = 0
    hashes = word_hashes(words)
    if n > 3:
        _, where, counts = np.unique(shingle_hashes(hashes, 3), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[where] > 1)
        covered = np.zeros(n + 1, np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + 3, -1)
        repeated = int((np.cumsum(covered) > 0).sum())
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(raw, minlength=256)
    size = max(1, chars)
    share = [symbols / size, kinds[65:91].sum() / size, kinds[48:58].sum() / size,
             (kinds[33:48].sum() + kinds[58:65].sum()) / size - symbols / size,
             dup_lines / max(1, len(lines)), repeated / max(1, n)]
    features = [float(np.arcsin(np.sqrt(min(1.0, max(0.0, s))))) for s in share]
    # Distinct words fall with length by a power law, so they are taken relative to it.
    distinct = len(np.unique(hashes))
    features += [float(np.log(size / max(1, n))), float(np.log(max(1, distinct)) / np.log(max(2, n)))]
    return n, chars, symbols, dup_lines, repeated, features


def with_stats(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source, row_key`` and the statistics of every whole text."""
    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_stats(t) for t in texts], columns=STATS.names)

    return (docs.select("doc_id", "lang", "source", row_key("doc_id", "text").alias("row_key"),
                        stats("text").alias("s"))
            .select("doc_id", "lang", "source", "row_key", "s.*"))


def pools(sizes: DataFrame) -> DataFrame:
    """``group, pool``: whose texts each group (``group, language, count``) is judged with.

    Groups of enough texts stand alone.  Smaller ones of a language are judged
    together or, if they are too few even so, with the language's largest group.
    Only languages with too few texts in all share one estimate.
    """
    enough = F.col("count") >= MIN_GROUP_ROWS
    languages = sizes.groupBy("language").agg(F.sum(F.when(enough, 0).otherwise(F.col("count"))).alias("rest"),
                                              F.max(F.struct("count", "group")).alias("top"))
    return sizes.join(languages, "language").select("group", F.when(enough, F.col("group"))
                                                    .when(F.col("rest") >= MIN_GROUP_ROWS, F.concat(F.lit("all "), "language"))
                                                    .when(F.col("top.count") >= MIN_GROUP_ROWS, F.col("top.group"))
                                                    .otherwise("other").alias("pool"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def inverse(covariances: pd.Series) -> pd.Series:
    """Inverse of each covariance matrix, given and returned row by row."""
    p = len(FEATURES)
    return pd.Series([np.linalg.inv(np.reshape(c, (p, p)) + np.diag(MIN_SPREAD ** 2)).ravel() for c in covariances],
                     dtype=object)


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis distance from the estimate of its pool, and the estimate's other columns."""
    p = len(FEATURES)
    off = [F.col("features")[i] - F.col("centre")[i] for i in range(p)]
    distance = sum(off[i] * sum(F.col("inverse")[i * p + j] * off[j] for j in range(p)) for i in range(p))
    return rows.join(estimates, "pool").withColumn("distance", distance).drop("centre", "inverse")


def moments(rows: DataFrame) -> DataFrame:
    """``pool, centre, inverse``: mean and inverse covariance of each pool's rows."""
    p = len(FEATURES)
    x = [F.col("features")[i] for i in range(p)]
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    means = rows.groupBy("pool").agg(*[F.avg(x[i]).alias(f"m{i}") for i in range(p)],
                                     *[F.avg(x[i] * x[j]).alias(f"m{i}_{j}") for i, j in pairs])
    covariance = [F.col(f"m{min(i, j)}_{max(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}") for i in range(p) for j in range(p)]
    return means.select("pool", F.array(*[f"m{i}" for i in range(p)]).alias("centre"),
                        inverse(F.array(*covariance)).alias("inverse"))


def estimate_pools(rows: DataFrame) -> DataFrame:
    """``pool, centre, inverse, scale``: a robust estimate for every pool of ``rows`` (``pool``, ``features``)."""
    p = len(FEATURES)
    quartiles = rows.groupBy("pool").agg(
        *[F.percentile_approx(F.col("features")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p)])
    # Start from medians and quartile ranges, which no minority of texts can move.
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)
              for i in range(p) for j in range(p)]
    estimates = stored(quartiles.select("pool", F.array(*[F.col(f"q{i}")[1] for i in range(p)]).alias("centre"),
                                        inverse(F.array(*spread)).alias("inverse")), "estimates")

    def quantiles(share: float, name: str) -> DataFrame:
        found = with_distance(rows, estimates).groupBy("pool").agg(F.percentile_approx("distance", share, 1000).alias(name))
        return stored(estimates.join(found, "pool"), "estimates")

    for _ in range(STEPS):
        tightest = with_distance(rows, quantiles(SUPPORT, "limit")).filter("distance <= limit")
        estimates = stored(moments(tightest), "estimates")
    return quantiles(0.5, "median").select("pool", "centre", "inverse", F.greatest("median", F.lit(1.0)).alias("scale"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its statistics, whether a fixed limit fails, and the verdict.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, distance, row_key``.  ``base_failed``:
    under ``MIN_WORDS`` words, or more than half of them repeated.  ``distance``
    is the squared distance in units of the pool's median; it is null where a
    fixed limit fails, as such texts take no part in the estimates.  Null texts
    have no words; null languages and sources are groups like others.  Repeated
    rows are judged alike; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = stored(with_stats(docs).withColumn("base_failed", failed)
                   .withColumn("language", F.to_json(F.struct("lang")))
                   .withColumn("group", F.to_json(F.struct("lang", "source"))), "quality")
    passed = stats.filter(~F.col("base_failed"))
    sizes = stored(passed.groupBy("group", "language").count(), "sizes")
    rows = stored(passed.join(stored(pools(sizes), "pools"), "group"), "pooled")
    judged = (with_distance(rows, estimate_pools(rows.select("pool", "features")))
              .withColumn("distance", F.col("distance") / F.col("scale"))
              .withColumn("kept", F.col("distance") <= MAX_DISTANCE).drop("pool", "scale"))
    rejected = (stats.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
                .withColumn("kept", F.lit(False)))
    return judged.unionByName(rejected).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance", "row_key")


def keep_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return keep_rows(docs, judge_quality(docs).filter("kept"))
