"""Removing passages that occur more than once.

Every string of ``LENGTH`` bytes is the start of a suffix.  In suffix order,
suffixes that begin with the same ``LENGTH`` bytes stand next to each other, by
position within a run.  A suffix whose previous neighbour starts alike has an
earlier match (its longest previous factor reaches ``LENGTH``), one whose next
neighbour does has a later match.  Bytes of matched strings are removed.

Sorting the suffixes of a whole corpus would multiply it, so only strings that
can match are sorted.  Each string has an anchor: the position of the smallest
hash among the short grams inside it.  Equal strings have equal anchors at the
same place, so strings whose anchor gram occurs once in the corpus are settled
by a count.  The others are brought together by anchor and sorted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.common import mix64, row_key, stored

LENGTH = 400
GRAM = 100
SLICE = 1 << 20                 # a longer text is searched in slices, which overlap by LENGTH - 1 bytes
# Passages with one anchor that are sorted in one place; more are dealt to
# several, and what is single in each place is then compared between them.
MOST_TOGETHER = 20_000
SORTED_BYTES = 4_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(400).integers(0, 1 << 63, 256, np.uint64)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at each position."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64)
    falling = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, INVERSE)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * falling, dtype=np.uint64)])
    rising = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - length, BASE)]), dtype=np.uint64)
    return mix64((sums[length:] - sums[:-length]) * rising)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Strings of the text grouped by anchor: the anchor gram's hash, first and last start."""
    place = np.uint64((1 << 21) - 1)
    for at in range(0, max(0, len(text) - LENGTH + 1), SLICE):
        data = np.frombuffer(text, np.uint8, min(SLICE + LENGTH - 1, len(text) - at), at)
        gram = string_hashes(data, GRAM)
        ranked = (gram & ~place) | np.arange(len(gram), dtype=np.uint64)        # of equal grams the first
        anchor = (sliding_min(ranked, LENGTH - GRAM + 1) & place).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor)) - 1
        yield gram[anchor[first]].view(np.int64), first + at, last + at


def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, text in zip(batch["row_key"], batch["text"]):
            for gram, first, last in anchored(text.encode("utf-8", "replace")):
                yield pd.DataFrame({"gram": gram, "row_key": key, "first": first, "last": last})


def gathered(frames: Iterator[pd.DataFrame], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """Fewer and larger frames with the same rows."""
    held, total = [], 0
    for frame in frames:
        held.append(frame)
        total += len(frame)
        if total >= rows:
            yield pd.concat(held, ignore_index=True)
            held, total = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes that the strings of each anchor in ``hits`` span."""
    for batch in batches:
        rows = []
        for key, order, text, hits in zip(batch["row_key"], batch["doc_id"], batch["text"], batch["hits"]):
            raw = text.encode("utf-8", "replace")
            rows += [(h["gram"], h["places"], key, order, h["first"], raw[h["first"]:h["last"] + LENGTH]) for h in hits]
            if len(rows) > 5_000:
                yield pd.DataFrame(rows, columns=PASSAGE)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=PASSAGE)


PASSAGE = ["gram", "places", "row_key", "doc_id", "first", "bytes"]


def matches(rows: pd.DataFrame, keep_first: bool) -> Iterator[pd.DataFrame]:
    """Sort the strings of some passages; give the spans of those that match another.

    Rows come in order of position.  Of passages dealt to several places, the
    first of each run of equal strings is also given with its hash.
    """
    raw = rows["bytes"].tolist()
    size = np.array(list(map(len, raw)))
    owner = np.repeat(np.arange(len(raw)), size - LENGTH + 1)
    begin = np.cumsum(size) - size
    within = np.arange(len(owner)) - np.repeat(np.cumsum(size - LENGTH + 1) - (size - LENGTH + 1), size - LENGTH + 1)
    suffix = string_hashes(np.frombuffer(b"".join(raw), np.uint8), LENGTH)[begin[owner] + within]
    order = np.argsort(suffix, kind="stable")
    alike = suffix[order[1:]] == suffix[order[:-1]]
    earlier, later = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    earlier[order[1:]] = alike
    later[order[:-1]] = alike
    matched = earlier if keep_first else earlier | later
    at = np.flatnonzero(matched)
    start = np.append(True, (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]])) if len(at) else np.zeros(0, bool)
    run, end = at[start], at[np.append(start[1:], True)] if len(at) else at
    first, key = rows["first"].to_numpy(np.int64), rows["row_key"].to_numpy(np.int64)
    yield pd.DataFrame({"row_key": key[owner[run]], "start": first[owner[run]] + within[run],
                        "end": first[owner[run]] + within[end] + LENGTH})
    spread = np.flatnonzero((rows["places"].to_numpy() > 1)[owner] & ~earlier)
    if len(spread):
        start = first[owner[spread]] + within[spread]
        yield pd.DataFrame({"row_key": key[owner[spread]], "start": start, "end": start + LENGTH,
                            "suffix": suffix[spread].view(np.int64), "doc_id": rows["doc_id"].to_numpy()[owner[spread]]})


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames that do not cut the passages of an anchor apart."""
    held: list[pd.DataFrame] = []
    total = 0
    for batch in batches:
        for at in range(0, len(batch), 2_000):
            part = batch.iloc[at:at + 2_000]
            total += int(part["bytes"].str.len().sum())
            held.append(part)
            if total >= SORTED_BYTES:
                rows = pd.concat(held, ignore_index=True)
                cut = int(np.searchsorted(rows["gram"].to_numpy(np.int64), rows["gram"].iloc[-1]))
                if cut:
                    yield rows.iloc[:cut].reset_index(drop=True)
                held, total = [rows.iloc[cut:]], int(rows["bytes"].iloc[cut:].str.len().sum())
    if held:
        yield pd.concat(held, ignore_index=True)


def cut(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[dict]]:
    """The bytes of a text outside some spans, and the spans with overlaps united."""
    raw = text.encode("utf-8", "replace")
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    removed = np.append(np.cumsum(change)[:-1] > 0, False)
    edges = np.flatnonzero(np.diff(np.append(False, removed).astype(np.int8)))
    left = np.frombuffer(raw, np.uint8)[~removed[:-1]].tobytes()
    return left, [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def remove_repeats(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, spans, kept, kept_sha256``.

    Removes each byte of the UTF-8 text that lies in a string of ``LENGTH`` bytes
    which also starts elsewhere, in this or another text.  With ``keep_first``
    the earliest of equal strings (by ``doc_id``, then position) stays.  ``spans``
    are the removed ``(start, end)`` in bytes; ``kept`` are the other bytes, null
    where nothing is removed and the text is unchanged.  Null texts count as
    empty.  Repeated rows are texts like others and so match each other; with
    ``keep_first`` fully identical rows cannot be told apart and lose the same.
    """
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.filter(F.octet_length("text") >= LENGTH).select("row_key", "text").mapInPandas(
        lambda batches: gathered(anchors(batches)), "gram long, row_key long, first int, last int"), "anchors")
    # Written first, so that Spark can split the join where one gram is very frequent.
    often = stored(found.groupBy("gram").count().filter("count > 1").select(
        F.col("gram").alias("_gram"), F.ceil(F.col("count") / MOST_TOGETHER).cast("int").alias("places")), "grams")
    hits = (found.join(often, F.col("gram") == F.col("_gram")).groupBy(F.col("row_key").alias("_key"))
            .agg(F.collect_set(F.struct("gram", "places", "first", "last")).alias("hits")))
    # One pass settles texts without a hit and sets the others aside.
    sorted_out = stored(texts.join(hits, F.col("row_key") == F.col("_key"), "left").select(
        "doc_id", "row_key", F.octet_length("text").cast("long").alias("n_bytes"), "hits",
        F.when(F.col("hits").isNull(), F.sha2("text", 256)).alias("sha"),
        F.when(F.col("hits").isNotNull(), F.col("text")).alias("text")), "texts")
    open_texts = sorted_out.filter("text is not null")

    together = (open_texts.select("row_key", "doc_id", "text", "hits").mapInPandas(
        passages, "gram long, places int, row_key long, doc_id long, first int, bytes binary")
        .withColumn("place", F.pmod(F.xxhash64("row_key"), F.col("places")))
        .repartition("gram", "place").sortWithinPartitions("place", "gram", "doc_id", "row_key", "first"))

    def sort_matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["row_key", "start", "end", "suffix", "doc_id"]
        for rows in whole_groups(batches):
            for out in matches(rows, keep_first):
                yield out.reindex(columns=columns).astype({"suffix": "Int64", "doc_id": "Int64"})

    spans = stored(together.mapInPandas(sort_matches, "row_key long, start long, end long, suffix long, doc_id long"), "spans")
    apart = spans.filter("suffix is not null")
    place = F.struct("doc_id", "row_key", "start")
    runs = stored(apart.groupBy(F.col("suffix").alias("_suffix")).agg(F.count("*").alias("n"), F.min(place).alias("least"))
                  .filter("n > 1"), "runs")
    between = apart.join(runs, F.col("suffix") == F.col("_suffix"))
    if keep_first:
        between = between.filter(place != F.col("least"))
    of_text = (spans.filter("suffix is null").select("row_key", "start", "end").union(between.select("row_key", "start", "end"))
               .groupBy(F.col("row_key").alias("_key")).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    @F.pandas_udf("struct<kept binary, spans array<struct<start long, end long>>>")
    def cut_out(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(*row) for row in zip(texts, starts, ends)], columns=["kept", "spans"])

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    changed = (open_texts.join(of_text, F.col("row_key") == F.col("_key"))
               .select("doc_id", "n_bytes", cut_out("text", "starts", "ends").alias("c"))
               .select("doc_id", "n_bytes", "c.spans", "c.kept", F.sha2("c.kept", 256).alias("kept_sha256")))
    unmatched = open_texts.join(of_text, F.col("row_key") == F.col("_key"), "left_anti").select(
        "doc_id", "n_bytes", none.alias("spans"), F.lit(None).cast("binary").alias("kept"), F.sha2("text", 256).alias("kept_sha256"))
    settled = sorted_out.filter("text is null").select(
        "doc_id", "n_bytes", none.alias("spans"), F.lit(None).cast("binary").alias("kept"), F.col("sha").alias("kept_sha256"))
    return changed.union(unmatched).union(settled)
