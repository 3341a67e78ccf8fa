"""Byte-level BPE ids of whole texts, and the texts behind ids.

A split pattern cuts a text into words.  Each word starts as its bytes; the leftmost
pair that has the lowest rank in the vocabulary becomes one token, again and again,
until no pair is left.  In each task DuckDB does this as one recursive query over rows
of tokens, for all words at once that the task meets for the first time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lastmile.session import send_package_code

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_WORDS = 200_000       # words of texts that are looked up together
QUERY_WORDS = 20_000        # new words in one query
KNOWN_WORDS = 400_000       # words whose ids a task remembers; beyond that it starts afresh
BLOCK_TOKENS = 500_000      # tokens decoded in one query
FEW_PAIRS = 30              # a word with more pairs left merges all equal ones in one step
STEPS = 50                  # merges of a word in one query; a longer word goes on in the next one

# One step per round: of each word, the leftmost pair with the lowest rank.  In long words the pairs equal
# to it merge with it, of overlapping ones every other from the left, as one by one would give.  Only where the
# new token can itself be part of a merge of lower rank (``alone``), the leftmost pair merges by itself.
MERGE = """
WITH RECURSIVE state(step, word, place, next, token) AS (
    SELECT 0, word, place, next, token FROM letters
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT a.step, a.word, a.place, a.next, b.next AS after, merged, alone
        FROM state a JOIN state b ON a.next = b.place JOIN merges ON a.token = first AND b.token = second
        WHERE a.step < $steps),
    best AS MATERIALIZED (
        SELECT word, min((merged::BIGINT << 32) + place) AS leftmost, max(step) + 1 AS step, count(*) > $few AS many
        FROM pairs GROUP BY word),
    numbered AS (
        SELECT pairs.*, row_number() OVER own AS n, lag(next) OVER own IS DISTINCT FROM place AS starts
        FROM pairs JOIN best USING (word) WHERE many AND merged = leftmost >> 32
        WINDOW own AS (PARTITION BY word ORDER BY place)),
    chosen AS MATERIALIZED (
        SELECT place, next, after, merged FROM pairs JOIN best ON place = leftmost & 4294967295
        UNION ALL
        SELECT place, next, after, merged FROM numbered WHERE n = 1 OR NOT alone
        QUALIFY n > 1 AND (n - max(CASE WHEN starts THEN n END) OVER (PARTITION BY word ORDER BY place)) % 2 = 0)
    SELECT best.step, word, a.place, coalesce(left_one.after, a.next), coalesce(left_one.merged, a.token)
    FROM state a JOIN best USING (word) LEFT JOIN chosen left_one ON a.place = left_one.place
    ANTI JOIN chosen right_one ON a.place = right_one.next)
), ends AS (SELECT word, max(step) AS step FROM state GROUP BY word)
SELECT step, word, place, next, token FROM state JOIN ends USING (word, step) ORDER BY place
"""

DECODE = """
SELECT part, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY part ORDER BY part
"""


class BytePairs:
    """A vocabulary of byte strings and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        merges = np.array([(ranks[whole[:cut]], ranks[whole[cut:]], rank) for whole, rank in ranks.items()
                           for cut in range(1, len(whole)) if whole[:cut] in ranks and whole[cut:] in ranks],
                          np.int32).reshape(-1, 3)
        first, second, merged = merges.T
        alone = np.concatenate([first[merged < first], second[merged < second]])
        self.merges = pa.table({"first": first, "second": second, "merged": merged, "alone": np.isin(merged, alone)})

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> BytePairs:
        """Read a file with a base64 string and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(text): int(rank) for text, rank in map(bytes.split, lines)}, pattern)


def database() -> duckdb.DuckDBPyConnection:
    """A database in the task's own memory, on its one core."""
    return duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})


class Encoder:
    """Encodes texts within one task and remembers the ids of their words."""

    def __init__(self, vocabulary: BytePairs):
        self.ranks = vocabulary.ranks
        self.split = regex.compile(vocabulary.pattern).findall
        self.letters = np.array([vocabulary.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.db = database()
        self.db.register("given", vocabulary.merges)
        self.db.execute("CREATE TABLE merges AS FROM given")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        found: list[list[bytes]] = [[] for _ in texts]
        runs, waiting = [], 0
        for row, text in enumerate(texts):
            words = self.split(text or "")
            for at in range(0, len(words), BLOCK_WORDS):
                runs.append((row, words[at:at + BLOCK_WORDS]))
                waiting += len(runs[-1][1])
                if waiting >= BLOCK_WORDS:
                    self._look_up(runs, found)
                    runs, waiting = [], 0
        self._look_up(runs, found)
        return [b"".join(ids) for ids in found]

    def _look_up(self, runs: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = []
        for word in set().union(*(words for _, words in runs)).difference(self.known):
            rank = self.ranks.get(word.encode("utf-8"))
            if rank is None:
                new.append(word)
            else:
                self.known[word] = rank.to_bytes(4, "little")
        for at in range(0, len(new), QUERY_WORDS):
            self._merge(new[at:at + QUERY_WORDS])
        for row, words in runs:
            found[row].append(b"".join(map(self.known.__getitem__, words)))

    def _merge(self, words: list[str]) -> None:
        """Learn the ids of new words."""
        encoded = [w.encode("utf-8") for w in words]
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        letters = self.letters[np.frombuffer(b"".join(encoded), np.uint8)]
        place = np.arange(len(letters), dtype=np.int32)
        following = place + np.int32(1)
        following[np.cumsum(sizes) - 1] = -1
        rows = pa.table({"word": np.repeat(np.arange(len(words), dtype=np.int32), sizes), "place": place, "next": following,
                         "token": letters})
        while len(rows):
            self.db.register("letters", rows)
            merged = self.db.execute(MERGE, {"steps": STEPS, "few": FEW_PAIRS}).fetchnumpy()
            done = merged["step"] < STEPS
            ids = merged["token"][done].astype("<u4").tobytes()
            whose = merged["word"][done]
            starts = np.flatnonzero(np.diff(whose, prepend=-1))     # rows are in order of place, so words are together
            whose = whose[starts]
            for word, a, b in zip(whose.tolist(), starts.tolist(), [*starts[1:].tolist(), None]):
                self.known[words[word]] = ids[4 * a:b and 4 * b]
            rows = pa.table({name: merged[name][~done] for name in ("word", "place", "next", "token")})


class Decoder:
    """Turns ids back into bytes within one task."""

    def __init__(self, vocabulary: BytePairs):
        self.db = database()
        self.db.register("given", pa.table({"token": pa.array(vocabulary.ranks.values(), pa.uint32()),
                                            "bytes": pa.array(vocabulary.ranks, pa.binary())}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS hex FROM given")

    def decode(self, ids: list[bytes]) -> list[bytes]:
        found: list[list[bytes]] = [[] for _ in ids]
        parts, waiting = [], 0
        for row, own in enumerate(ids):
            for at in range(0, len(own), 4 * BLOCK_TOKENS):
                parts.append((row, np.frombuffer(own[at:at + 4 * BLOCK_TOKENS], "<u4")))
                waiting += len(parts[-1][1])
                if waiting >= BLOCK_TOKENS:
                    self._join(parts, found)
                    parts, waiting = [], 0
        if parts:
            self._join(parts, found)
        return [b"".join(texts) for texts in found]

    def _join(self, parts: list[tuple[int, np.ndarray]], found: list[list[bytes]]) -> None:
        tokens = np.concatenate([own for _, own in parts])
        self.db.register("tokens", pa.table({"part": np.repeat(np.arange(len(parts)), [len(own) for _, own in parts]),
                                             "place": np.arange(len(tokens)), "token": tokens}))
        for part, text in self.db.execute(DECODE).fetchall():
            found[parts[part][0]].append(text)


def encode_documents(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``doc_id, ids`` for each row; ``ids`` is binary, four little-endian bytes for each id.

    Special tokens are not recognised: their text is encoded like any other.  A null text counts as
    empty and has no ids.  Repeated rows and ids stay; other columns are ignored.
    """
    send_package_code()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())]))


def decode_documents(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``doc_id, ids, bytes`` for each row of ``encode_documents``: the text's UTF-8 bytes, put together from its ids.

    Null ids count as none.  An id that the vocabulary lacks adds nothing.
    """
    send_package_code()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            texts = decoder.decode([own or b"" for own in batch.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("bytes", T.BinaryType())]))
