"""Resampling weights and draws against counts made one n-gram at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from lastmile.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RNG = np.random.default_rng(5)
WORDS = [f"w{i}" for i in range(60)] + ["É", "Straße", "x" * 300, "日本"]
# Made-up texts: nulls, no words, one and two words, repeated rows, long words and a long text.
TEXTS = [(i, " ".join(RNG.choice(WORDS, 5 + i % 50))) for i in range(200)]
TEXTS += [(200, None), (201, ""), (202, "?! -"), (203, "One"), (204, "Two-words"), (205, "x_Y,z\x00É"), (3, TEXTS[3][1]), (None, None),
          (None, TEXTS[4][1]), (206, " ".join(RNG.choice(WORDS, 3000)))]
TARGET = [(1, "w1 w2 w3 " * 30), (2, None), (3, "W4, w5")]


def ngrams(text: str | None) -> tuple[int, list[bytes]]:
    words = WORD.findall((text or "").encode().lower())
    return len(words), [b" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(ngram: bytes) -> int:
    return zlib.crc32(ngram) % 10_000


@pytest.mark.parametrize("block", [100_000, 7])
def test_draw(spark, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", block)
    ours = Counter(bucket(n) for _, t in TEXTS for n in ngrams(t)[1])
    theirs = Counter(bucket(n) for _, t in TARGET for n in ngrams(t)[1])
    s, t = sum(ours.values()), sum(theirs.values())
    rows = []
    for doc_id, text in TEXTS:
        n, found = ngrams(text)
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * (s + 10_000) / ((ours[b] + 1) * (t + 10_000))))
                     for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n])
    long_enough = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): k for k, r in enumerate(long_enough[:20 * len(long_enough) // 100], 1)}
    want = Counter((*r[:4], ranks.get(id(r))) for r in rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, weight int").repartition(4)
    target = spark.createDataFrame(TARGET, "item_id long, text string")
    got = resampling.resample(docs, target, percent=20).collect()
    assert Counter(map(tuple, got)) == want and len(ranks) > 20


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    some = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    assert resampling.resample(some, empty, percent=100).first()["rank"] == 1


def test_table_tells_items_with_equal_keys_apart():
    items = np.array([3, 5, 3, 7, 5, 5])
    table = resampling.NgramTable(np.full(6, 9, np.uint64), lambda a, b: items[a] == items[b])
    assert len(set(table.slots.tolist())) == 3
    assert [items[table.held[s]] for s in table.slots] == items.tolist()


def test_hashes_equal_the_libraries():
    a, b = np.array([[1, 2 ** 63], [7, 0]], np.uint64)
    assert resampling.xxhash64(a, b).tolist() == [xxhash.xxh64_intdigest(x.tobytes() + y.tobytes()) for x, y in zip(a, b)]
    pairs = [(b"ab", b"c" * n) for n in (0, 1, 5, 255, 4000)]
    crc = [np.array([zlib.crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1)]
    joined = resampling.Crc32().joined(*crc, np.array([len(second) for _, second in pairs]))
    assert joined.tolist() == [zlib.crc32(first + second) for first, second in pairs]
