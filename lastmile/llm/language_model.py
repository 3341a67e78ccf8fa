"""Scoring texts with a context-tree model of bytes, next to a plain word model.

Context-tree weighting predicts a byte as eight binary decisions.  Each decision
is counted for every context, that is the 0 to ``DEPTH`` bytes before it, and
estimated by the Krichevsky-Trofimov rule (KT).  A context's weighted estimate
mixes its own KT estimate with the product of those of its longer contexts, so
the training text itself decides how much each depth counts.

Every context of the training texts is in the tree, however rare.  Contexts that
end with the same two bytes form a branch of their own, and Spark deals the
branches to its tasks.  Only contexts of up to one byte are weighted in one place.
Probabilities of frequent byte strings are sent to every task; those of all others
are joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.common import lower_words, stored, word_hashes

DEPTH = 5                       # bytes of context, 2 to 6
GRAM_SHARE = 2.0 ** -22         # byte strings above it (at most 2 ** 22) are looked up in the tasks, others joined
WORD_SHARE = 2.0 ** -21         # words above it (at most 2 ** 21) are looked up in the tasks, others joined
CHUNK_BYTES = 4_000_000
MERGE_ROWS = 2_000_000
BRANCH_ROWS = 100_000           # branches are weighted together up to about this size
LOG_2 = np.log(2)
END = np.uint64(0)              # stands for the end of a text among word hashes


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, it and the ``DEPTH`` bytes before it; and each text's number of bytes.

    Before a text stand zero bytes.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    size = np.array(list(map(len, raw)), np.int64)
    pad = b"\0" * DEPTH
    data = np.frombuffer(pad + pad.join(raw), np.uint8)
    n = len(data) - DEPTH
    if n <= 0:
        return np.zeros(0, np.uint64), size
    h = np.zeros(n, np.uint64)
    for i in range(DEPTH + 1):
        h = (h << np.uint64(8)) | data[i:i + n]
    own = np.ones(n, bool)              # without the padding between texts
    ends = np.cumsum(size + DEPTH)[:-1]
    for i in range(DEPTH):
        own[ends - DEPTH + i] = False
    return h[own], size


def chunks(texts: list[str | None], most: int = CHUNK_BYTES) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``most`` characters together."""
    part, total = [], 0
    for text in texts:
        part.append(text)
        total += len(text or "")
        if total >= most:
            yield part
            part, total = [], 0
    if part:
        yield part


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of counts by key."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return key[starts], np.add.reduceat(count, starts) if len(key) else count


def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of byte grams (kind 0) and words (kind 1), summed before they leave the task."""
    held = {0: ([], []), 1: ([], [])}

    def give(kind: int) -> pd.DataFrame:
        key, count = merged(*held[kind])
        held[kind][0].clear(), held[kind][1].clear()
        return pd.DataFrame({"kind": np.int32(kind), "key": key.view(np.int64), "n": count})

    for batch in batches:
        for part in chunks(batch["text"].tolist()):
            words = np.append(np.concatenate([word_hashes(lower_words(t)) for t in part]), np.full(len(part), END))
            for kind, values in ((0, grams(part)[0]), (1, words)):
                key, count = np.unique(values, return_counts=True)
                held[kind][0].append(key)
                held[kind][1].append(count)
                if sum(map(len, held[kind][0])) > MERGE_ROWS:
                    found = merged(*held[kind])
                    held[kind][0][:], held[kind][1][:] = [found[0]], [found[1]]
                    if len(found[0]) > MERGE_ROWS // 2:
                        yield give(kind)
    for kind in held:
        if held[kind][0]:
            yield give(kind)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive arguments, by Stirling's series."""
    shift = np.ones_like(x)
    for i in range(6):
        shift *= np.where(x < 16, x + i, 1.0)
    y = np.where(x < 16, x + 6, x)
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(shift)


def decisions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones decided at each of the 255 inner nodes of the byte tree (columns 1 to 255)."""
    levels = [counts]
    while levels[-1].shape[1] > 1:
        levels.append(levels[-1].reshape(len(counts), -1, 2).sum(axis=2))
    tree = np.concatenate(levels[:0:-1], axis=1)            # node totals, the root first
    below = np.concatenate([tree[:, 1:], counts], axis=1)   # children of node i are 2i and 2i + 1
    return below[:, 0::2], below[:, 1::2]


def log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT rule gives a whole sequence of decisions."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


class ContextTree:
    """The contexts of no byte and of one byte, from which all branches start.

    ``mixed[c, i]`` is what they add to the probability of a one at inner node ``i``
    after byte ``c``, and ``left[c, i]`` the share that longer contexts have in it.
    ``logs[c]`` holds the log10 probabilities of all bytes after ``c`` where the byte
    before ``c`` is new.
    """

    def __init__(self, pairs: pd.DataFrame, branches: pd.DataFrame):
        """``pairs``: ``gram, n`` of two bytes; ``branches``: ``node, weighted``, summed over the branches after each byte."""
        tally, longer = np.zeros(1 << 16), np.zeros(1 << 16)
        tally[pairs["gram"].to_numpy(np.int64)] = pairs["n"]
        longer[branches["node"].to_numpy(np.int64)] = branches["weighted"]
        tally, longer = tally.reshape(256, 256), longer.reshape(256, 256)[:, 1:]
        ends = decisions(tally)
        share, weighted = weigh(*ends, longer)
        first = decisions(tally.sum(axis=0, keepdims=True))
        first_share, _ = weigh(*first, weighted.sum(axis=0, keepdims=True))
        left = 1 - first_share
        self.mixed = np.pad(first_share * chance(*first) + left * share * chance(*ends), ((0, 0), (1, 0)))
        self.left = np.pad(left * (1 - share), ((0, 0), (1, 0)))
        self.logs = self._bytes((self.mixed + self.left / 2)[:, 1:])

    @staticmethod
    def _bytes(one: np.ndarray) -> np.ndarray:
        """Log10 probability of each byte from the probability of a one at each inner node."""
        logs = np.zeros((len(one), 1))
        for level in range(8):
            p = one[:, (1 << level) - 1:(2 << level) - 1]
            logs = np.stack([logs + np.log10(1 - p), logs + np.log10(p)], axis=2).reshape(len(one), 2 << level)
        return logs


def chance(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The KT rule's probability that the next decision is a one."""
    return (ones + 0.5) / (zeros + ones + 1)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of a context's own estimate, and its weighted log probability; ``longer``: the sum of its longer contexts'."""
    block = log_block(zeros, ones)
    weighted = np.logaddexp(block, longer) - LOG_2
    return np.exp(np.minimum(block - LOG_2 - weighted, 0)), weighted


def branch_levels(gram: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """Weigh whole branches, one decision of the byte after the other.

    Gives ``level, nodes, weighted, steps``: the nodes after two bytes of context with
    their weighted log probability, and from there to the longest contexts
    ``share, chance, parents``, where ``parents`` leads to the step before.
    """
    for level in range(8):
        bit = (gram >> np.uint64(7 - level)) & np.uint64(1)
        nodes, up = np.unique(gram >> np.uint64(8 - level), return_inverse=True)
        zeros, ones = np.bincount(up, n * (bit == 0)), np.bincount(up, n * (bit == 1))
        tallies, ups = [(zeros, ones)], [up]
        for depth in range(DEPTH - 1, 1, -1):
            nodes, up = np.unique(nodes & np.uint64((1 << (8 * depth + level)) - 1), return_inverse=True)
            zeros, ones = np.bincount(up, zeros), np.bincount(up, ones)
            tallies.append((zeros, ones))
            ups.append(up)
        weighted = log_block(*tallies[0])
        steps = [(np.ones(len(weighted)), chance(*tallies[0]), ups[0])]
        for tally, up in zip(tallies[1:], ups[1:]):
            share, weighted = weigh(*tally, np.bincount(up, weighted))
            steps.append((share, chance(*tally), up))
        yield level, nodes, weighted, steps[::-1]


def place(nodes: np.ndarray, level: int) -> np.ndarray:
    """Where the tree of short contexts keeps a node: 256 times its last byte, plus the number of the inner node."""
    byte, bits = (nodes >> np.uint64(level)) & np.uint64(255), nodes & np.uint64((1 << level) - 1)
    return (byte << np.uint64(8) | np.uint64(1 << level) | bits).astype(np.int64)


def whole_branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by branch in larger frames that do not cut a branch apart."""
    held, total, enough = [], 0, BRANCH_ROWS
    for batch in batches:
        held.append(batch)
        total += len(batch)
        if total >= enough:
            rows = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(rows["branch"].to_numpy(), rows["branch"].iloc[-1]))
            if cut:
                yield rows.iloc[:cut]
            held, total = [rows.iloc[cut:]], len(rows) - cut
            enough = max(BRANCH_ROWS, 2 * total)
    if total:
        yield pd.concat(held, ignore_index=True)


def weigh_branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node, weighted``: what the branches of a task add to the contexts of one byte."""
    sums = np.zeros(1 << 16)
    for rows in whole_branches(batches):
        for level, nodes, weighted, _ in branch_levels(rows["gram"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(float)):
            np.add.at(sums, place(nodes, level), weighted)
    node = np.flatnonzero(sums)
    yield pd.DataFrame({"node": node, "weighted": sums[node]})


def gram_scores(gram: np.ndarray, n: np.ndarray, tree: ContextTree) -> np.ndarray:
    """Log10 probability of the last byte of each gram after the others, for the grams of whole branches."""
    last, context = gram & np.uint64(255), (gram >> np.uint64(8)) & np.uint64(0xFFFF)
    scores = tree.logs[(context & np.uint64(255)).astype(np.intp), last.astype(np.intp)]
    _, branch = np.unique(context, return_inverse=True)
    seen = np.flatnonzero((np.bincount(branch, n) > 0)[branch])
    if not len(seen):
        return scores
    gram, total = gram[seen], np.zeros(len(seen))
    for level, nodes, _, steps in branch_levels(gram, n[seen]):
        at = place(nodes, level)
        mixed, left = tree.mixed.ravel()[at], tree.left.ravel()[at]
        for share, one, parents in steps:
            mixed, left = (mixed + left * share * one)[parents], (left * (1 - share))[parents]
        total += np.log10(np.where((gram >> np.uint64(7 - level)) & np.uint64(1), mixed, 1 - mixed))
    scores[seen] = total
    return scores


class GramTable:
    """Scores of the frequent byte grams."""

    def __init__(self, table: pd.DataFrame):
        """``table``: ``gram, score``."""
        gram = table["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(gram)
        self.keys, self.scores = gram[order], table["score"].to_numpy(np.float64)[order]

    def index(self) -> None:
        """A hash table to find grams fast; built once in each Python process."""
        self.bits = max(4, int(len(self.keys) * 4).bit_length())
        self.slot = np.full(1 << self.bits, -1, np.int32)
        self.slot[self._hash(self.keys)] = np.arange(len(self.keys))
        self.crowded_out = np.setdiff1d(np.arange(len(self.keys)), self.slot)     # their slot is another gram's

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each gram, 0 for those not in the table, and which these are."""
        if not len(self.keys):
            return np.zeros(len(gram)), np.ones(len(gram), bool)
        at = self.slot[self._hash(gram)]
        missing = (at < 0) | (self.keys[at] != gram)
        if len(self.crowded_out):
            other = np.flatnonzero(missing & (at >= 0))
            near = np.searchsorted(self.keys[self.crowded_out], gram[other])
            near = self.crowded_out[np.minimum(near, len(self.crowded_out) - 1)]
            same = self.keys[near] == gram[other]
            at[other[same]], missing[other[same]] = near[same], False
        return np.where(missing, 0.0, self.scores[at]), missing


class LanguageModel:
    """The context tree, the counts of byte grams and words, and the totals behind them."""

    def __init__(self, training: DataFrame):
        """Learn from all whole texts of ``training``; null texts count as empty."""
        counts = stored(training.select("text").mapInPandas(count_texts, "kind int, key long, n long")
                        .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
        self.words = counts.filter("kind = 1").select(F.col("key").alias("word"), "n")
        total = self.words.agg(F.sum("n"), F.count("*")).first()
        self.tokens, self.vocabulary = total[0] or 0, total[1]
        frequent = self.words.filter(F.col("n") >= self.tokens * WORD_SHARE).toPandas()
        order = np.argsort(frequent["word"].to_numpy(np.int64).view(np.uint64))
        self.frequent = (frequent["word"].to_numpy(np.int64).view(np.uint64)[order], frequent["n"].to_numpy(np.int64)[order])
        self.grams = counts.filter("kind = 0").select(F.col("key").alias("gram"), "n")
        pairs = self.grams.groupBy(F.col("gram").bitwiseAND(F.lit(0xFFFF)).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
        branches = self._branches(self.grams).mapInPandas(weigh_branches, "node long, weighted double")
        self.tree = ContextTree(pairs, branches.groupBy("node").agg(F.sum("weighted").alias("weighted")).toPandas())
        often = self.grams.filter(F.col("n") >= int(pairs["n"].sum()) * GRAM_SHARE)
        self.frequent_grams = GramTable(self.score_grams(often.select("gram")).toPandas())

    @staticmethod
    def _branches(grams: DataFrame) -> DataFrame:
        """Grams brought together and sorted by the last two bytes of their context."""
        branch = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF)).cast("int")
        return grams.withColumn("branch", branch).repartition("branch").sortWithinPartitions("branch")

    def score_grams(self, asked: DataFrame) -> DataFrame:
        """``gram, score`` for each distinct ``gram`` asked for, whether or not the training texts hold it."""
        tree = self.tree

        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in whole_branches(batches):
                scores = gram_scores(rows["gram"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(float), tree)
                yield pd.DataFrame({"gram": rows["gram"], "score": scores})[rows["asked"].to_numpy(bool)]

        grams = (self.grams.withColumn("asked", F.lit(False))
                 .union(asked.select("gram", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")))
                 .groupBy("gram").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")))
        return self._branches(grams).mapInPandas(scored, "gram long, score double")


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per input row: ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the context tree's log10 probability of the text's bytes.
    ``base_score`` is that of its words and its end under smoothed word counts;
    ``n_known`` of these ``n_tokens`` occur in the training texts.  Null texts
    count as empty: one token, the end, and a score of 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.frequent_grams, model.frequent))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, (word, count) = sent.value
        table.index()
        for batch in batches:
            at = 0
            for part in chunks(batch["text"].tolist(), CHUNK_BYTES // 4):
                gram, size = grams(part)
                scores, missing = table.find(gram)
                sums = np.concatenate([[0.0], np.cumsum(scores)])
                ends = np.cumsum(size)
                rare = np.split(gram[missing].view(np.int64), np.concatenate([[0], np.cumsum(missing)])[ends[:-1]])
                rows = []
                for text in part:
                    tokens = np.append(word_hashes(lower_words(text)), END)
                    near = np.minimum(np.searchsorted(word, tokens), len(word) - 1) if len(word) else np.zeros(len(tokens), int)
                    known = word[near] == tokens if len(word) else np.zeros(len(tokens), bool)
                    rows.append((len(tokens), int(known.sum()), float(np.log10(count[near[known]] + 1.0).sum()),
                                 tokens[~known].view(np.int64)))
                out = pd.DataFrame(rows, columns=["n_tokens", "n_frequent", "frequent_sum", "others"])
                out["doc_id"] = batch["doc_id"].iloc[at:at + len(part)].to_numpy()
                out["score"] = sums[ends] - sums[ends - size]
                out["grams"] = rare
                at += len(part)
                yield out

    # Ids travel as text: pandas would round large ones where some are null.
    rows = stored(docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        scored, "doc_id string, n_tokens long, n_frequent long, frequent_sum double, others array<long>, score double, grams array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (rows.select("row", F.explode("others").alias("word")).join(model.words, "word")
            .groupBy(F.col("row").alias("_row")).agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum")))
    held = rows.select("row", F.explode("grams").alias("gram"))
    added = (held.join(stored(model.score_grams(held.select("gram")), "grams").withColumnRenamed("score", "_score"), "gram")
             .groupBy(F.col("row").alias("_text")).agg(F.sum("_score").alias("rare_score")))
    each = float(np.log10(model.tokens + model.vocabulary + 1))
    return (rows.drop("others", "grams").join(rare, F.col("row") == F.col("_row"), "left").join(added, F.col("row") == F.col("_text"), "left")
            .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * F.lit(each)).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))
