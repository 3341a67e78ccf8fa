"""Near duplicates by an LSH forest.

A document is the set of its word shingles.  MinHash values of the set are cut
into several short rows, one per tree.  In each tree the documents are sorted by
their row; documents that share many shingles tend to share a long prefix and so
stand next to each other.  Each document is compared with its next few
neighbours.  No depth is fixed: where the order is crowded, neighbours agree to
a greater depth, where it is sparse, to a smaller one.

A sketch of the set, carried along, discards neighbours that are clearly
different.  The others are compared on their full sets.  Linked documents form
components, which are found without listing all pairs of a large group.

Where more rows start alike than a row has neighbours, a link can hide among
them: one original with thousands of versions that differ more from each other
than from it.  Such crowded runs are searched whole, all rows against all rows
of other components, in blocks that are spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.common import keep_rows, lower_words, mix64, row_key, shingle_hashes, stored, word_hashes
from lastmile.llm.graph import components

SIMILARITY = 0.8
TREES, DEPTH = 16, 8            # sorted orders, and MinHash values that each sorts by
NEIGHBOURS = 4                  # following rows that each row is compared with, in each order
SKETCH = 64                     # one-byte MinHash values that estimate the similarity
# Estimates scatter by 0.05 around a similarity of 0.8, so this lets 9,999 of 10,000 such pairs pass.
LEAST_ESTIMATE = 0.60
FIRST_LINKS = 2                 # candidates per document that are confirmed first
# Rows that start with the same values form a run.  Two sets with a similarity of 0.8 share
# no run of two values in any order once in ten million times.
RUN_VALUES = 2
# Six standard deviations below 0.8: passes all but one of some ten million such pairs.
LEAST_CROWDED_ESTIMATE = 0.5
SKETCH_BLOCK, SET_BLOCK = 4096, 1024    # rows on each side of a task's comparison, which bounds its memory

_RNG = np.random.default_rng(20)
FACTORS = (_RNG.integers(0, 1 << 32, TREES * DEPTH + SKETCH, np.uint32) | np.uint32(1))[:, None]
OFFSETS = _RNG.integers(0, 1 << 32, TREES * DEPTH + SKETCH, np.uint32)[:, None]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(lower_words(text))
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else words


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    low = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):        # keeps the work in the processor's cache
        low = np.minimum(low, (short[i:i + 2048] * FACTORS + OFFSETS).min(axis=1))
    return low


def describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, set_key, trees, sketch`` of every row."""
    @F.pandas_udf("struct<n_shingles long, set_key long, trees binary, sketch binary>")
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingle_set(text, size)
            if not len(found):
                rows.append((0, None, None, None))
                continue
            key = mix64(np.array([mix64(found).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0]
            low = min_hashes(found)
            high = (low[:TREES * DEPTH] * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(">u2")
            rows.append((len(found), key, high.tobytes(), (low[TREES * DEPTH:] * np.uint32(0x85EBCA6B) >> np.uint32(24)).astype(np.uint8).tobytes()))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "trees", "sketch"])
        return out.astype({"set_key": "Int64"})

    return (docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), described("text").alias("d"))
            .select("doc_id", "row_key", "d.*"))


def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Similar neighbours in sorted rows, and the rows at both ends of the partition.

    Gives ``a, b, estimate`` for pairs.  For the first and last few rows it
    gives the row itself, as their neighbours may be in another partition.
    """
    last = None
    edges = ["tree", "prefix", "set_key", "sketch"]
    for batch in batches:
        if last is None:
            yield batch.head(NEIGHBOURS)[edges]
            last = batch.head(0)
        rows = pd.concat([last, batch], ignore_index=True)
        n, new = len(rows), len(last)
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(n, SKETCH)
        tree, key = rows["tree"].to_numpy(), rows["set_key"].to_numpy(np.int64)
        for back in range(1, NEIGHBOURS + 1):
            i = np.arange(max(new, back), n)
            share = (sketch[i] == sketch[i - back]).mean(axis=1)
            near = (share >= LEAST_ESTIMATE) & (tree[i] == tree[i - back]) & (key[i] != key[i - back])
            a, b = key[i[near]], key[i[near] - back]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "estimate": share[near]})
        last = rows.tail(NEIGHBOURS)
    if last is not None:
        yield last[edges]


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """``a, b, estimate``: pairs of set keys that are neighbours in some tree and look similar."""
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.substring("trees", t * (2 * DEPTH) + 1, F.lit(2 * DEPTH)).alias("prefix")))
    rows = sets.select(F.explode(prefixes).alias("t"), "set_key", "sketch").select("t.tree", "t.prefix", "set_key", "sketch")
    schema = "tree int, prefix binary, set_key long, sketch binary, a long, b long, estimate double"
    order = ["tree", "prefix", "set_key"]

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in neighbours(batches):
            yield found.reindex(columns=["tree", "prefix", "set_key", "sketch", "a", "b", "estimate"]).astype(
                {"tree": "Int32", "set_key": "Int64", "a": "Int64", "b": "Int64"})

    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(complete, schema), "neighbours")
    # Neighbours across partition ends: a few rows for each partition.
    ends = found.filter("a is null").select("tree", "prefix", "set_key", "sketch").distinct()
    across = ends.coalesce(1).sortWithinPartitions(*order).mapInPandas(complete, schema)
    return (found.union(across).filter("a is not null").groupBy("a", "b").agg(F.max("estimate").alias("estimate")))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets have at least the given Jaccard similarity."""
    first, second = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    percent = round(100 * similarity)
    return pairs.join(first, "a").join(second, "b").filter(100 * common >= percent * union).select("a", "b")


def in_blocks(rows: DataFrame, group: str, per_block: int, least: int = 2) -> DataFrame:
    """Deal the rows of each group to pairs of blocks, so that rows of different components meet.

    Adds ``first, second, own``: the pair of blocks, and which of them holds the
    row.  Left out are groups of one component and those under ``least`` rows.
    The largest component of a large group has blocks to itself, and these are
    not paired with each other.
    """
    sizes = rows.groupBy(group, "root").count().groupBy(group).agg(
        F.sum("count").alias("n"), F.count("*").alias("n_roots"), F.max(F.struct("count", "root")).alias("top"))
    large = F.col("n") > per_block
    blocks = stored(sizes.filter((F.col("n_roots") > 1) & (F.col("n") >= least)).select(
        group, F.when(large, F.col("top.root")).alias("main"),
        F.ceil(F.when(large, F.col("top.count")).otherwise(0) / per_block).alias("n_main"),
        F.ceil((F.col("n") - F.when(large, F.col("top.count")).otherwise(0)) / per_block).alias("n_rest")), "blocks")
    in_main = F.col("root") == F.col("main")
    spot = F.xxhash64("set_key")
    own = F.when(in_main, F.col("n_rest") + F.pmod(spot, "n_main")).otherwise(F.pmod(spot, "n_rest"))
    last = F.when(in_main, F.col("n_rest")).otherwise(F.col("n_rest") + F.col("n_main")) - 1
    return (rows.join(blocks, group).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
            .drop("main", "n_main", "n_rest", "other"))


def connecting(labels: np.ndarray, left: np.ndarray, right: np.ndarray,
               alike: Callable[[np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Pairs of rows that connect what all alike pairs of ``left`` and ``right`` connect.

    ``alike`` gives one row of truth values over ``right`` for each row asked
    for.  Rows with equal labels are connected already.
    """
    labels, a, b = labels.copy(), [], []
    for start in range(0, len(left), 256):
        part = left[start:start + 256]
        for i, found in zip(part, alike(part)):
            partners = right[found]
            while len(partners := partners[labels[partners] != labels[i]]):
                a.append(i)
                b.append(partners[0])
                labels[labels == labels[partners[0]]] = labels[i]
    return a, b


def sides(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows of the first and of the second block."""
    own = rows["own"].to_numpy()
    return np.flatnonzero(own == rows["first"].iloc[0]), np.flatnonzero(own == rows["second"].iloc[0])


def similar_sketches(rows: pd.DataFrame) -> pd.DataFrame:
    """``a, b``: set keys that connect all rows of different components with similar sketches."""
    left, right = sides(rows)
    values = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, SKETCH).T.copy()
    root, key = rows["root"].to_numpy(), rows["set_key"].to_numpy()

    def alike(i: np.ndarray) -> np.ndarray:
        same = np.zeros((len(i), len(right)), np.uint8)
        for value in values:
            same += value[i][:, None] == value[right]
        return (same >= LEAST_CROWDED_ESTIMATE * SKETCH) & (root[i][:, None] != root[right])

    a, b = connecting(np.arange(len(rows)), left, right, alike)
    return pd.DataFrame({"a": key[a], "b": key[b]}, dtype=np.int64)


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each set of ``left`` has in common with each of ``right``."""
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out, step = np.zeros((len(left), len(right)), np.float32), 4096
    for start in range(0, int(shared.sum()), step):
        here = slice(*np.searchsorted(column, [start, start + step]))
        holds = np.zeros((len(sets), step), np.float32)
        holds[row[here], column[here] - start] = 1
        out += holds[left] @ holds[right].T
    return out


def crowded_links(sets: DataFrame, roots: DataFrame, full_sets: Callable[[DataFrame], DataFrame],
                  similarity: float) -> DataFrame:
    """``a, b``: roots of components that a link within a crowded run connects."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(
        t, F.substring("trees", t * (2 * DEPTH) + 1, F.lit(2 * RUN_VALUES))))
    rooted = stored(sets.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
                    .select("set_key", F.coalesce("root", "set_key").alias("root"), "trees", "sketch"), "rooted")
    runs = in_blocks(rooted.select("set_key", "root", F.explode(starts).alias("run")), "run", SKETCH_BLOCK,
                     NEIGHBOURS + 2)
    similar = (runs.join(rooted.select("set_key", "sketch"), "set_key").groupBy("run", "first", "second")
               .applyInPandas(similar_sketches, "a long, b long"))
    # A link between components lies within one cluster of similar sketches.
    clusters = components(stored(similar, "similar")).toDF("set_key", "cluster").join(rooted.select("set_key", "root"), "set_key")
    clusters = stored(clusters, "clusters")
    percent = round(100 * similarity)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = sides(rows)
        found, root = list(rows["shingles"]), rows["root"].to_numpy()
        common, n = common_counts(found, left, right), np.array([len(s) for s in found])
        near = np.zeros((len(rows), len(right)), bool)
        near[left] = 100 * common >= percent * (n[left][:, None] + n[right] - common)
        a, b = connecting(root, left, right, lambda i: near[i])
        return pd.DataFrame({"a": root[a], "b": root[b]}, dtype=np.int64)

    full = stored(full_sets(clusters.select("set_key")), "full-sets")
    return (in_blocks(clusters, "cluster", SET_BLOCK).join(full, "set_key").groupBy("cluster", "first", "second")
            .applyInPandas(linked, "a long, b long"))


def near_copies(docs: DataFrame, size: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept, row_key``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document itself included; ``kept`` marks that document.  Equal sets are
    always linked.  Empty and null texts have no shingles and are linked with
    nothing.  Null ids are passed over as component ids while there is another;
    rows that repeat an id and a text are one document and get equal results.
    """
    described = stored(describe(docs, size), "shingles")
    sets = stored(described.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"),
        F.first("trees").alias("trees"), F.first("sketch").alias("sketch")), "sets")
    pairs = stored(candidate_pairs(sets), "pairs")

    # Full sets are built again, only for the texts that have a candidate.
    @F.pandas_udf("array<long>")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, size).view(np.int64) for t in texts], dtype=object)

    def full_sets(needed: DataFrame) -> DataFrame:
        wanted = needed.join(sets.select("set_key", F.col("row_key").alias("_key")), "set_key")
        texts = docs.select(row_key("doc_id", "text").alias("_row_key"), "text")
        return (texts.join(wanted, F.col("_row_key") == F.col("_key")).dropDuplicates(["set_key"])
                .select("set_key", full_set("text").alias("shingles")))

    full = stored(full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()), "full-sets")

    # The best candidates of each document mostly connect its group already; of
    # the others only those between different groups can add anything.
    ends = pairs.select("a", "b", "estimate", F.explode(F.array("a", "b")).alias("node"))
    best = Window.partitionBy("node").orderBy(F.desc("estimate"), F.xxhash64("a", "b"))
    first = (ends.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= FIRST_LINKS)
             .select("a", "b").distinct())
    links = stored(confirmed(first, full, similarity), "links")
    roots = components(links)
    root_a, root_b = roots.toDF("_a", "root_a"), roots.toDF("_b", "root_b")
    open_pairs = (pairs.join(first, ["a", "b"], "left_anti")
                  .join(root_a, F.col("a") == F.col("_a"), "left").join(root_b, F.col("b") == F.col("_b"), "left")
                  .filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))
    roots = components(links.union(confirmed(open_pairs, full, similarity)))
    joined = components(stored(crowded_links(sets, roots, full_sets, similarity), "links")).toDF("_root", "top")

    grouped = sets.select("set_key", "least_id").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_key")).join(joined, F.col("root") == F.col("_root"), "left")
    grouped = stored(grouped.select("set_key", "least_id", F.coalesce("top", "root").alias("root")), "groups")
    # Written first, so that Spark can split the join where one component is very large.
    least = stored(grouped.groupBy("root").agg(F.min("least_id").alias("component_id")), "groups")
    of_set = grouped.join(least, "root").select(F.col("set_key").alias("_set"), "component_id")
    result = described.join(of_set, F.col("set_key") == F.col("_set"), "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"), "row_key")


def drop_near_copies(docs: DataFrame, size: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns."""
    return keep_rows(docs, near_copies(docs, size, similarity).filter("kept"), once=True)
