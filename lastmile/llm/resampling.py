"""Importance resampling: documents that look like a target collection.

Texts are described by hashed runs of one to three words.  A bucket of the hash gains
by how much more often the target texts use it than the corpus does, and a
document weighs the sum of its gains.  Random noise of the Gumbel distribution on the
weights makes the highest scores a draw without replacement by importance.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.common import stored
from lastmile.session import send_package_code

BUCKETS = 10_000
LONGEST = 3                 # words in the longest run
BLOCK_WORDS = 100_000       # words whose runs are interned together

# Digits, letters and all bytes above ASCII make up words; A-Z become a-z, the rest spaces.
_KEPT = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
WORD_BYTES = bytes(b if b in _KEPT else 32 for b in range(256)).lower()


# The constants of the 64-bit xxHash.
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                                 0x27D4EB2F165667C5)]


def xxhash64(*lanes: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash of up to three 64-bit numbers, for all rows of the arrays at once."""
    p1, p2, p3, p4, p5 = PRIMES
    h = np.full(len(lanes[0]), p5 + np.uint64(8 * len(lanes)))
    for lane in lanes:
        h ^= _rotated(lane * p2, 31) * p1
        h = _rotated(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def _rotated(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


class Crc32:
    """Checksums of joined strings from the checksums of their parts.

    A checksum is linear in its bits, so what bytes behind a string do to it is a
    sum over its four bytes, and one table lookup for each.
    """

    def __init__(self):
        # What one zero byte does to each value of each byte of a checksum.
        after = np.empty(256, np.uint32)
        after[np.arange(256) ^ 255] = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(0xFF000000)
        values = np.arange(256, dtype=np.uint32)
        self.doubled = [np.stack([after, *(values << np.uint32(8 * place - 8) for place in (1, 2, 3))])]
        self.tables = {0: np.stack([values << np.uint32(8 * place) for place in range(4)])}

    @staticmethod
    def shifted(tables: np.ndarray, at: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
        return (tables[at, 0, crc & 255] ^ tables[at, 1, crc >> 8 & 255]
                ^ tables[at, 2, crc >> 16 & 255] ^ tables[at, 3, crc >> 24])

    def table(self, length: int) -> np.ndarray:
        """What ``length`` bytes do to a checksum, put together from powers of two."""
        if length not in self.tables:
            found, power = self.tables[0], 0
            while length >> power:
                if power == len(self.doubled):
                    self.doubled.append(self.shifted(self.doubled[-1][None], 0, self.doubled[-1]))
                if length >> power & 1:
                    found = self.shifted(self.doubled[power][None], 0, found)
                power += 1
            self.tables[length] = found
        return self.tables[length]

    def joined(self, first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksums of strings ``first + second``; ``lengths`` are those of the second ones."""
        distinct, at = np.unique(lengths, return_inverse=True)
        return self.shifted(np.stack([self.table(n) for n in distinct.tolist()]), at, first) ^ second


class NgramTable:
    """Equal items of a batch in one slot each of an open-addressed table.

    ``slots`` has the slot of every item, ``held`` the item that each slot was made for (-1: free).
    ``same(a, b)`` compares items in full.  It decides where 64-bit ``keys`` are equal;
    an item that finds its slot taken by another one goes on to the next slot.
    """

    def __init__(self, keys: np.ndarray, same: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        size = 1 << (2 * len(keys)).bit_length()
        self.held = np.full(size, -1)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            at = self.slots[left]
            free = self.held[at] < 0
            self.held[at[free]] = left[free]
            other = self.held[at]
            equal = keys[other] == keys[left]
            equal[equal] = same(other[equal], left[equal])
            left = left[~equal]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)

    def fill(self, crc: np.ndarray, counted: np.ndarray) -> None:
        """Store the bucket of each slot and how many of the ``counted`` items it has."""
        self.buckets = (crc % BUCKETS).astype(np.int64)
        self.counts = np.bincount(self.slots[counted], minlength=len(self.held))


def ngram_tables(texts: Iterable[str | None], checksums: Crc32) -> Iterator[tuple[NgramTable, np.ndarray, np.ndarray]]:
    """All n-grams of the texts: tables, which of their items are n-grams, and the text that each of those is from.

    Words are gathered into blocks of bounded size, also those of one long text.  Each
    block gives one table for each length of n-gram.
    """
    words, pieces = [], []
    for row, text in enumerate(texts):
        own = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
        for at in range(0, len(own), BLOCK_WORDS):      # a piece of a long text also has the next words
            piece = own[at:at + BLOCK_WORDS + LONGEST - 1]
            words += piece
            pieces.append((row, min(BLOCK_WORDS, len(own) - at), len(piece)))
            if len(words) >= BLOCK_WORDS:
                yield from _tables(words, np.array(pieces), checksums)
                words, pieces = [], []
    if words:
        yield from _tables(words, np.array(pieces), checksums)


def _tables(words: list[bytes], pieces: np.ndarray, checksums: Crc32) -> Iterator[tuple[NgramTable, np.ndarray, np.ndarray]]:
    rows, starting, sizes = pieces.T
    piece = np.repeat(np.arange(len(pieces)), sizes)
    starts = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < starting[piece]
    texts = np.empty(len(words), object)
    texts[:] = words
    word_keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    one = NgramTable(word_keys, lambda a, b: texts[a] == texts[b])
    taken = np.flatnonzero(one.held >= 0)
    distinct = texts[one.held[taken]]
    # Checksum of each distinct word, alone and with a space before it, and the length of the latter.
    alone, spaced = np.zeros((2, len(one.held)), np.uint32)
    lengths = np.zeros(len(one.held), np.int64)
    alone[taken] = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(taken))
    lengths[taken] = np.fromiter(map(len, distinct), np.int64, len(taken)) + 1
    spaced[taken] = checksums.joined(np.full(len(taken), zlib.crc32(b" "), np.uint32), alone[taken], lengths[taken] - 1)

    table, keys, crc = one, word_keys, alone
    for n in range(1, min(LONGEST, len(words)) + 1):
        if n > 1:       # a run is the run that is one word shorter, and its last word
            shorter, last = table.slots[:-1], one.slots[n - 1:]
            keys = xxhash64(keys[:-1], word_keys[n - 1:])
            table = NgramTable(keys, lambda a, b: (shorter[a] == shorter[b]) & (last[a] == last[b]))
            taken = np.flatnonzero(table.held >= 0)
            a, b = shorter[table.held[taken]], last[table.held[taken]]
            before, crc = crc, np.zeros(len(table.held), np.uint32)
            crc[taken] = checksums.joined(before[a], spaced[b], lengths[b])
        inside = np.flatnonzero(starts[:len(keys)] & (piece[:len(keys)] == piece[n - 1:]))
        table.fill(crc, inside)
        yield table, inside, rows[piece[inside]]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; one number per bucket reaches the driver."""
    send_package_code()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, checksums = np.zeros(BUCKETS, np.int64), Crc32()
        for batch in batches:
            for table, _, _ in ngram_tables(batch["text"], checksums):
                total += np.bincount(table.buckets, table.counts, BUCKETS).astype(np.int64)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counts = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target than in the documents."""
    ours, theirs = bucket_counts(docs).tolist(), bucket_counts(target).tolist()
    s, t = sum(ours), sum(theirs)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + BUCKETS) / ((a + 1) * (t + BUCKETS))))
                     for a, b in zip(ours, theirs)])


def add_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for each row of ``docs``."""
    send_package_code()

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        sums = np.zeros((3, len(texts)), np.int64)
        for table, inside, rows in ngram_tables(texts, Crc32()):
            gained = gains[table.buckets][table.slots[inside]]
            sums[1] += np.bincount(rows, minlength=len(texts))
            sums[2] += np.bincount(rows, gained, len(texts)).astype(np.int64)
        # n words hold 3n - 3 runs of one to three words, or 0, 1 and 3 for up to two words.
        sums[0] = np.where(sums[1] <= 1, sums[1], sums[1] // 3 + 1)
        return pd.DataFrame(sums.T, columns=["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row; ``rank`` (from 1) is null for rows not drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn, those with the highest
    scores, ties by smaller id (null first).  Null and empty texts have no features and weight 0.
    Repeated rows are drawn one by one.  Other columns of ``docs`` and ``target`` are ignored.
    """
    scored = add_weights(docs, bucket_gains(docs, target)).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") < least_words).alias("short"), F.monotonically_increasing_id().alias("row"))
    scored = stored(scored, "resampling")
    # Sorted ranges are counted and numbered in place; only their counts come together.
    order = ["short", F.desc("score"), "doc_id", "row"]
    ranges = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "resampling")
    part = F.shiftright("place", 33)
    sizes = ranges.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(~F.col("short")).alias("long_enough"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sizes = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.floor(F.sum("long_enough").over(everything) * percent / 100).alias("drawn"))
    rank = F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1
    return (ranges.withColumn("part", part).join(F.broadcast(sizes), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")))
