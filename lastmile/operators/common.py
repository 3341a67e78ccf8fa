"""Generic building blocks shared by the domain operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.session import shared_dir


def pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 largest: bool = False) -> DataFrame:
    """One row per key: the row whose ``order_by`` tuple is smallest (or largest).

    Expressed as a ``min_by``/``max_by`` aggregate rather than a window, so
    Spark combines map-side before the shuffle: a key holding a large share of
    the rows is reduced in every input partition instead of landing whole in
    one task.  Rows tied on the ordering are treated as copies; any one of
    them is returned.  Output columns keep the input order.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_by)])
    value = F.struct(*[F.col(c) for c in others])
    pick = F.max_by(value, ordering) if largest else F.min_by(value, ordering)
    picked = df.groupBy(*keys).agg(pick.alias("_picked"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_picked.{c}").alias(c) for c in df.columns])


def nulls_last(c: Column) -> list[Column]:
    """Ordering terms that sort nulls after every value."""
    return [c.isNull(), c]


def pairwise(arr: Column, fn) -> Column:
    """``fn(a, b)`` over consecutive elements of an array (n - 1 results).

    Elements are bound to lambda variables, so ``arr`` appears only a fixed
    number of times in the plan however often ``fn`` uses its arguments.
    """
    n = F.size(arr)
    return F.zip_with(F.slice(arr, 1, F.greatest(n - 1, F.lit(0))),
                      F.slice(arr, F.least(F.lit(2), F.greatest(n, F.lit(1))), F.greatest(n - 1, F.lit(0))), fn)


def numbered(df: DataFrame, groups: Sequence[str], order_by: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, in the given order, however large a group is.

    Rows are sorted in ranges over all tasks.  A group may lie in several ranges, so each range counts its
    rows of each group, and only these counts are added up and sent to all tasks.  There must not be
    more than some 100,000 groups, nor null ones, and ``order_by`` must not leave ties.  ``df`` is read twice, first
    to cut the ranges, so store it if it is costly.
    """
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*groups, *order_by).sortWithinPartitions(*groups, *order_by)
              .withColumn("_row", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_row", 33)).checkpoint())
    sizes = ranged.groupBy("_range", *groups).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return ranged.join(F.broadcast(sizes), ["_range", *groups]).withColumn(name, F.col("_row") - F.col("_first") + F.col("_before")).select(*df.columns, name)
