"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import os
import string

import numpy as np
import pytest
import tiktoken

from lastmile.llm import byte_pairs

# Made-up texts: nulls, empties, runs of one character, text of special tokens, odd spaces, long words without a break.
TEXTS = ["The quick brown fox's 12 jumps!", None, "", " \n\n  x", "a" * 3000, "=" * 777 + " " * 500 + "end", "<|endoftext|>",
         "é▁😀\x00 ü\x85\x1c  z", "日本語" * 200, "ababab" * 300, "aaaaabaaaa" * 100,
         "".join(np.random.default_rng(3).choice(list(string.ascii_letters), 2500)), " ".join(f"w{i}" for i in range(3000))]


def library(vocabulary: byte_pairs.BytePairs) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library_and_decode_to_the_text(spark, name):
    vocabulary = byte_pairs.BytePairs.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, b"clash") for i, t in rows], "doc_id long, text string, ids binary").repartition(2)
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, vocabulary), vocabulary).collect()
    ids = library(vocabulary).encode_ordinary
    want = [(i, np.array(ids(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows]
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.bytes)) for r in got), key=repr) == sorted(want, key=repr)


def test_small_blocks_and_restarts_change_nothing(monkeypatch):
    for name, size in [("BLOCK_WORDS", 50), ("QUERY_WORDS", 7), ("KNOWN_WORDS", 100), ("BLOCK_TOKENS", 11), ("STEPS", 2)]:
        monkeypatch.setattr(byte_pairs, name, size)
    vocabulary = byte_pairs.BytePairs.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [t and t[:400] for t in TEXTS]
    found = byte_pairs.Encoder(vocabulary).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library(vocabulary).encode_ordinary(t or "") for t in texts]
    assert byte_pairs.Decoder(vocabulary).decode(found) == [(t or "").encode() for t in texts]


def test_merges_that_a_new_token_brings_forward():
    """A vocabulary in which ``ab`` then ``abc`` comes before a second ``ab``."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"de": 257, b"ab": 258, b"bb": 259, b"abab": 260}
    vocabulary = byte_pairs.BytePairs(ranks, r"\S+")
    texts = ["abcab", "ababcabab", "abababab", "bbbbb", "deabcde"]
    assert [np.frombuffer(f, "<u4").tolist() for f in byte_pairs.Encoder(vocabulary).encode(texts)] == [
        library(vocabulary).encode_ordinary(t) for t in texts]


def test_no_rows(spark):
    vocabulary = byte_pairs.BytePairs({bytes([b]): b for b in range(256)})
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(empty, vocabulary), vocabulary).count() == 0
