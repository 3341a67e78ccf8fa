"""Mixing sources to target weights.

Each source's documents are dealt by hash to blocks.  A source takes whole
passes over its blocks and part of a last one, so that the words it gives come
near its target.  The drawn blocks are then spread over output shards by a
splitting tree: at each node a multivariate hypergeometric draw divides the
exact block quotas of all sources between the two halves of the shards, so
every shard holds a fair random mix and no block is lost or drawn twice.  Only
block sums and quotas reach the driver; documents move once, to their shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.common import SPACE, row_key, stored

WEIGHTS = (5.0, 2.0, 1.0)       # repeated over the sources in code point order, null last
MAX_EPOCHS = 3                  # no document is taken more often than this
BLOCKS_PER_SOURCE = 512         # the driver plans with this many sums per source
SHARDS = 64
BROADCAST_ROWS = 200_000        # a plan with more blocks is joined by a shuffle


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not white space (null: 0)."""
    starts = F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", " ")
    trimmed = F.trim(starts)
    spaces = F.char_length(trimmed) - F.char_length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return F.when(trimmed == "", F.lit(0)).otherwise(spaces + 1).cast("long")


def target_sizes(sizes: Sequence[float], weights: Sequence[float] = WEIGHTS, epochs: int = MAX_EPOCHS) -> list[float]:
    """Words to take from each source: shares by weight of the total of ``sizes``.

    A target stops at ``epochs`` times its source's size, and what it leaves is
    shared by weight among the others until none is above its limit.
    """
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], float)
    size = np.array(sizes, float)
    limit, target = size * epochs, np.zeros(len(size))
    free = np.ones(len(size), bool)
    while free.any():
        share = weight / weight[free].sum() * (size.sum() - target[~free].sum())
        over = free & (share > limit)
        if not over.any():
            target[free] = share[free]
            break
        target[over] = limit[over]
        free &= ~over
    return target.tolist()


def draw_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often each block is taken so that the words taken come near ``target``."""
    total = sizes.sum()
    if not total:
        return np.ones(len(sizes), int)
    passes = int(target / total + 1e-9)
    taken, left = np.full(len(sizes), passes), target - passes * total
    for b in rng.permutation(len(sizes)):
        if sizes[b] <= left:
            taken[b] += 1
            left -= sizes[b]
    rest = np.flatnonzero(taken == passes)
    if len(rest) and left > 0:
        smallest = rest[np.argmin(sizes[rest])]
        taken[smallest] += sizes[smallest] < 2 * left
    return taken


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide block quotas (one per source) among shards; returns ``shards`` rows that sum to them."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def placed(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, its source's name as a key without nulls, and its block."""
    source = F.concat(F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.lit("0")), F.coalesce("source", F.lit("")))
    block = F.pmod(F.xxhash64(row_key("doc_id", "text"), F.lit(1)), F.lit(BLOCKS_PER_SOURCE)).cast("int")
    return docs.select(F.struct("*").alias("row"), source.alias("_source"), block.alias("_block"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and the shards that each block goes to.

    The first result has ``doc_id, size, _source, _block``; the second ``_source,
    _block, source_size, target, shards``, where ``shards`` lists one shard for
    each time the block is taken.  It has at most ``BLOCKS_PER_SOURCE`` rows per
    source.  The same rows give the same plan, whatever their order.
    """
    sized = stored(placed(docs).select("row.doc_id", word_count(F.col("row.text")).alias("size"), "_source", "_block"), "mix")
    blocks: dict[str, dict[int, int]] = defaultdict(dict)
    for source, block, size in sized.groupBy("_source", "_block").agg(F.sum("size")).collect():
        blocks[source][block] = size
    names = sorted(blocks)
    rng = np.random.default_rng(seed)
    totals = [sum(blocks[n].values()) for n in names]
    targets = target_sizes(totals, weights)
    draws = []
    for name, target in zip(names, targets):
        ids = np.array(sorted(blocks[name]))
        times = draw_blocks(np.array([blocks[name][b] for b in ids], float), target, rng)
        draws.append(rng.permutation(np.repeat(ids, times)))
    quotas = split_quotas(np.array([len(d) for d in draws]), shards, rng) if names else np.zeros((shards, 0), int)
    rows = []
    for i, name in enumerate(names):
        goes: dict[int, list[int]] = {b: [] for b in blocks[name]}
        for block, shard in zip(draws[i], np.repeat(np.arange(shards), quotas[:, i])):
            goes[int(block)].append(int(shard))
        rows += [(name, b, totals[i], targets[i], s) for b, s in goes.items()]
    plan = docs.sparkSession.createDataFrame(
        rows, "_source string, _block int, source_size long, target double, shards array<int>")
    return sized, F.broadcast(plan) if len(rows) <= BROADCAST_ROWS else plan


def mix_report(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, source_size, target, taken`` (words, repeats counted).

    Null texts have size 0, and a null source is a source of its own.
    Repeated rows are documents like others.
    """
    sized, plan = plan_mix(docs, weights)
    return (sized.join(plan, ["_source", "_block"])
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as it is taken, shuffled within shards."""
    _, plan = plan_mix(docs, weights, shards)
    taken = (placed(docs).join(plan.select("_source", "_block", "shards"), ["_source", "_block"])
             .select("row", F.posexplode("shards").alias("time", "shard")))
    order = F.xxhash64("row.doc_id", "row.text", "time")
    return taken.repartition("shard").sortWithinPartitions("shard", order).select("row.*")
