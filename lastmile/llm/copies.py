"""Exact duplicates by sorting content.

Texts are equal when they match after all white space is deleted.  Rows are
dealt to range partitions by the head of the normalised text, with splitters
that Spark samples from the data, and each partition is sorted externally, so
equal texts become neighbours and are compared in full.  A text held by very
many rows would fill one range, so a salt from the row's own key splits every
text into a fixed number of runs.  The runs are then united by digest, which
moves a few dozen bytes per row and no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.common import keep_rows, row_key, stored

RUNS_PER_TEXT = 64      # the most runs that the copies of one text are dealt to


def without_space(text: Column) -> Column:
    """The text without space, tab, newline, vertical tab, form feed and carriage return."""
    for char in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: the group of equal texts it belongs to and who stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` and ``row_key``.
    The row with the longest original text stays, then the smallest ``doc_id``
    (null last).  A null text counts as empty, and all empty texts are equal.
    Of fully identical rows (same id and text) none can be told apart: they
    share one result, and ``kept`` is true for each.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.select("doc_id", row_key("doc_id", "text").alias("row_key"),
                        F.char_length(text).alias("length"), without_space(text).alias("norm"))
            .withColumn("head", F.substring("norm", 1, 24))
            .withColumn("digest", F.xxhash64("norm"))
            .withColumn("run", F.pmod("row_key", F.lit(RUNS_PER_TEXT))))
    # The range partitioning on (head, digest, run) already brings the rows of a
    # window partition together, so the window sorts in place and adds no exchange.
    ranged = rows.repartitionByRange("head", "digest", "run")
    run = Window.partitionBy("head", "digest", "run").orderBy("norm")
    same = Window.partitionBy("head", "digest", "run").orderBy("norm", "row_key")
    sorted_rows = (ranged
                   .withColumn("new_text", ~F.col("norm").eqNullSafe(F.lag("norm").over(same)))
                   .select("doc_id", "row_key", "length",
                           F.when(F.col("new_text"), F.sha2("norm", 256)).alias("sha"),
                           "head", "digest", "run", "norm"))
    sorted_rows = sorted_rows.withColumn("text_sha256", F.last("sha", ignorenulls=True).over(run))
    narrow = stored(sorted_rows.select("doc_id", "row_key", "length", "text_sha256"), "copies")
    order = F.struct((-F.col("length")).alias("l"), F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("d"))
    # Written first, so that Spark can split the join where one text has very many rows.
    groups = stored(narrow.groupBy("text_sha256").agg(F.min(order).alias("best"), F.count("*").alias("group_size")), "copies")
    return (narrow.join(groups, "text_sha256")
            .select("doc_id", F.col("best.d").alias("keep_id"), "group_size",
                    ((-F.col("best.l") == F.col("length")) & F.col("best.d").eqNullSafe(F.col("doc_id"))).alias("kept"),
                    "text_sha256", "row_key"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of equal texts, the one that stays, with all its columns."""
    return keep_rows(docs, copy_groups(docs).filter("kept"), once=True)
