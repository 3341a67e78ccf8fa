"""Encoding texts with a SentencePiece vocabulary, and decoding them back.

The best segmentation of a text is found by Viterbi search over the pieces of
the vocabulary.  The search streams: it keeps only a window of positions, and
as soon as all paths that are still alive pass through one boundary, the ids up
to it are final and are given out.  Pieces never continue past the end of a
word, so paths always meet there and the result for a word can be reused.

Characters that the vocabulary lacks become byte pieces, so decoding restores
every text exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"                 # stands for a space inside pieces
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
BYTE_PENALTY = 10.0             # a character in bytes costs this much more than the rarest piece
CHECK_EVERY = 256               # positions between searches for a common boundary
CACHED_WORDS = 200_000          # per Python process
TEXTS_AT_ONCE = 500
LITERAL_MARK = 0xD800           # stands for a MARK that the text itself holds; no valid text has this code
NOTHING = np.iinfo(np.int64).min


class PieceModel:
    """Vocabulary of a serialised SentencePiece model.

    Unigram models carry log probabilities.  Merge (BPE) models carry merge
    ranks; by Zipf's law the r-th most frequent piece has a probability near
    1 / r, so the rank's negative logarithm stands in.  For these the ids are
    those of the most probable path, which can differ from the merge order's.
    """

    def __init__(self, serialised: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialised)
        merges = model.trainer_spec.model_type == 2
        self.prefix = MARK if model.normalizer_spec.add_dummy_prefix else ""
        self.score: dict[str, tuple[float, int]] = {}
        self.byte_ids = np.zeros(256, np.int32)
        raw: list[bytes] = []
        for i, p in enumerate(model.pieces):
            raw.append(p.piece.replace(MARK, " ").encode())
            if p.type == BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value], raw[i] = i, bytes([value])
            elif p.type in (NORMAL, USER_DEFINED):
                self.score[p.piece] = (-math.log(2 - p.score) if merges else p.score), i
        self.raw = Ragged(raw)
        self.longest = max(map(len, self.score), default=1)
        self.starts = {p[:n] for p in self.score for n in range(1, len(p) + 1)}
        self.byte_score = min((s for s, _ in self.score.values()), default=0.0) - BYTE_PENALTY
        spans_words = any(MARK in p.lstrip(MARK) for p in self.score)
        spans_lines = any("\n" in p for p in self.score)
        self.word = re.compile(r"(?s).+" if spans_words else f"{MARK}+[^{MARK}]*|[^{MARK}]+" if spans_lines
                               else f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")
        # The same prefixes and scores by hash, for many words at once.
        texts = sorted(self.starts, key=len)
        codes = np.frombuffer("".join(t.ljust(self.longest) for t in texts).encode("utf-32-le"), np.uint32)
        codes = codes.reshape(len(texts), -1).astype(np.uint64)
        h, size = np.zeros(len(texts), np.uint64), np.array(list(map(len, texts)))
        for i in range(self.longest):
            h = np.where(size > i, extend_hash(h, codes[:, i]), h)
        order = np.argsort(h)
        found = [self.score.get(texts[i], (-math.inf, 0)) for i in order]
        self.hashes = h[order]
        self.hash_score, self.hash_id = np.array([f[0] for f in found]), np.array([f[1] for f in found], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known, self.known_ids = WordIndex(), Ragged([])

    def best_path(self, text: str) -> Iterator[list[int]]:
        """Ids of the best segmentation, in chunks, each given out once it is final."""
        start, n = 0, len(text)
        best, back = {0: 0.0}, {}
        score, starts = self.score, self.starts
        furthest, checked = 0, 0
        for i in range(n):
            if i not in best:
                continue
            if i > start and furthest <= i:             # no piece spans i: all paths meet here
                yield self._ids(text, back, start, i)
                start, best, back, checked = i, {i: best[i]}, {}, i
            elif i - checked >= CHECK_EVERY:
                checked = i
                meet = self._common_boundary(back, [j for j in best if j >= i], start)
                if meet > start:
                    yield self._ids(text, back, start, meet)
                    start = meet
                    best = {j: s for j, s in best.items() if j >= i}
                    back = {j: b for j, b in back.items() if j > meet}
            here = best[i]
            for j in range(i + 1, min(n, i + self.longest) + 1):
                piece = text[i:j]
                if piece not in starts:
                    break
                found = score.get(piece)
                if found and here + found[0] > best.get(j, -math.inf):
                    best[j], back[j] = here + found[0], (i, found[1])
                    furthest = max(furthest, j)
            if text[i] not in score and here + self.byte_score > best.get(i + 1, -math.inf):
                best[i + 1], back[i + 1] = here + self.byte_score, (i, -1)
                furthest = max(furthest, i + 1)
        yield self._ids(text, back, start, n)

    @staticmethod
    def _common_boundary(back: dict, alive: list[int], start: int) -> int:
        """The last boundary that the best paths to all positions in ``alive`` share."""
        points = set(alive)
        while len(points) > 1:
            last = max(points)
            points.remove(last)
            points.add(back[last][0] if last > start else start)
        return points.pop()

    def _ids(self, text: str, back: dict, start: int, end: int) -> list[int]:
        ids = []
        while end > start:
            at, piece = back[end]
            ids += [piece] if piece >= 0 else self._byte_pieces(ord(text[at]))[::-1]
            end = at
        return ids[::-1]

    def _byte_pieces(self, code: int) -> list[int]:
        return self.byte_ids[list((MARK if code == LITERAL_MARK else chr(code)).encode())].tolist()

    def best_words(self, words: list[str]) -> list[np.ndarray]:
        """``best_path`` of many short words side by side, one array lane per word."""
        n, width = len(words), max(map(len, words))
        size = np.array(list(map(len, words)))
        codes = np.frombuffer("".join(w.ljust(width) for w in words).encode("utf-32-le", "surrogatepass"),
                              np.uint32).reshape(n, width)
        best = np.full((n, width + 1), -np.inf)
        best[:, 0] = 0
        piece, length = np.zeros((n, width + 1), np.int64), np.zeros((n, width + 1), np.int64)
        for i in range(width):
            lane = np.flatnonzero((size > i) & np.isfinite(best[:, i]))
            h = np.zeros(len(lane), np.uint64)
            for j in range(i + 1, min(width, i + self.longest) + 1):
                fits = size[lane] >= j
                lane, h = lane[fits], h[fits]
                h = extend_hash(h, codes[lane, j - 1].astype(np.uint64))
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                found = self.hashes[at] == h
                score, ids = np.where(found, self.hash_score[at], -np.inf), self.hash_id[at]
                if j == i + 1:
                    lacking = ~np.isfinite(score)
                    score[lacking], ids[lacking] = self.byte_score, -1 - codes[lane[lacking], i].astype(np.int64)
                total = best[lane, i] + score
                better = total > best[lane, j]
                won = lane[better]
                best[won, j], piece[won, j], length[won, j] = total[better], ids[better], j - i
                lane, h = lane[found], h[found]
                if not len(lane):
                    break
        out, end, rows = np.full((n, width), NOTHING), size.copy(), np.arange(n)
        for k in range(width - 1, -1, -1):
            rows = rows[end[rows] > 0]
            if not len(rows):
                break
            out[rows, k] = piece[rows, end[rows]]
            end[rows] -= length[rows, end[rows]]
        filled = out != NOTHING
        parts = np.split(out[filled], np.cumsum(filled.sum(1))[:-1])
        for r in np.flatnonzero(((out < 0) & filled).any(1)):
            parts[r] = np.array([i for p in parts[r].tolist() for i in ([p] if p >= 0 else self._byte_pieces(-1 - p))])
        return parts

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        counts, index = [], []
        for text in texts:
            marked = self.prefix + text.replace(MARK, chr(LITERAL_MARK)).replace(" ", MARK) if text else ""
            words = self.word.findall(marked)
            counts.append(len(words))
            index.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        new = self.known.new
        ids: list[np.ndarray] = [np.zeros(0, np.int64)] * len(new)
        for low, high in ((0, 6), (6, 10), (10, 16), (16, 32), (32, 64)):
            some = [i for i, w in enumerate(new) if low < len(w) <= high]
            if some:
                for i, found in zip(some, self.best_words([new[i] for i in some])):
                    ids[i] = found
        for i, w in enumerate(new):
            if len(w) > 64:
                ids[i] = np.array([p for chunk in self.best_path(w) for p in chunk])
        self.known.new = []
        self.known_ids.extend(ids)
        return [self.known_ids.take(i).astype(np.int32) for i in index]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids in UTF-8."""
        return self.raw.take(ids).astype(np.uint8).tobytes()[len(self.prefix):]


class WordIndex(dict):
    """Numbers words in order of appearance; ``new`` lists those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class Ragged:
    """Many short integer sequences in one flat array."""

    def __init__(self, parts: list):
        self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.extend([np.frombuffer(p, np.uint8) for p in parts])

    def extend(self, parts: list[np.ndarray]) -> None:
        if parts:
            sizes = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
            self.flat = np.concatenate([self.flat, *parts]).astype(np.int32)
            self.starts = np.concatenate([self.starts, self.starts[-1] + sizes])

    def take(self, which: np.ndarray) -> np.ndarray:
        """The chosen sequences, one after the other."""
        start, size = self.starts[which], self.starts[which + 1] - self.starts[which]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(start - ends + size, size) + np.arange(total)]


def extend_hash(h: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hash of a string from the hash of all but its last character."""
    h = (h ^ (code + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


_MODELS: dict[bytes, PieceModel] = {}


def _model(serialised: bytes) -> PieceModel:
    """The model, built once per Python process."""
    if serialised not in _MODELS:
        _MODELS[serialised] = PieceModel(serialised)
    return _MODELS[serialised]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, n_ids, restored`` per row of ``docs``.

    ``restored`` tells whether decoding the ids gives the text back.  Null texts
    count as empty and have no ids; repeated rows are encoded like others.  The
    model file is read here and travels with the tasks.
    """
    with open(model_file, "rb") as f:
        serialised = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(serialised)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                texts = part.column("text").to_pylist()
                ids = model.encode(texts)
                ends = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array(np.diff(ends)), pa.array([model.decode(x) == (t or "").encode() for x, t in zip(ids, texts)])],
                    ["doc_id", "ids", "n_ids", "restored"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {doc_id}, ids array<int>, n_ids int, restored boolean")
