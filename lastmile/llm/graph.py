"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``); equal roots are connected.

    Each round hangs every node on its smallest neighbour and follows that
    pointer once more, then keeps only the links between different trees, so the
    graph shrinks fast and no round gathers a node's neighbours in one place.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = stored(both.filter("a != b").distinct(), "links")
    roots = stored(left.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct(), "roots")
    while left.take(1):
        first = left.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("b"))
        first = stored(first, "pointers")
        step = first.withColumnsRenamed({"a": "_a", "b": "_b"})
        pointer = stored(first.join(step, F.col("b") == F.col("_a"), "left")
                         .select("a", F.coalesce("_b", "b").alias("to")), "pointers")
        to_a, to_b = pointer.toDF("_a", "ta"), pointer.toDF("_b", "tb")
        left = stored(left.join(to_a, left["a"] == F.col("_a")).join(to_b, left["b"] == F.col("_b"))
                      .filter("ta != tb").select(F.col("ta").alias("a"), F.col("tb").alias("b")).distinct(), "links")
        roots = stored(roots.join(to_a, roots["root"] == F.col("_a"), "left")
                       .select("node", F.coalesce("ta", "root").alias("root")), "roots")
    return roots
