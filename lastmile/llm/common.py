"""What the corpus operators share: intermediate tables, row keys and words."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.session import new_run_dir

# White space as the operators see it: space, tab, newline, vertical tab, form
# feed and carriage return.  Python's ``bytes.split`` splits on the same six.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps start from the written files, so a lost executor costs only
    its own tasks, and a table that several steps use is computed once.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's own content.

    Operators join on it instead of ``doc_id``, which may be null or repeated;
    rows with equal keys hold the same values and get the same result.
    """
    return F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in columns])


def keep_rows(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose key of id and text is in ``kept``, with all their columns.

    ``once``: of rows with the same id and text, one.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("row_key"))
    if once:
        rows = rows.dropDuplicates(["row_key"])
    return rows.join(kept.select("row_key"), "row_key", "left_semi").select("row.*")


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; other letters keep their case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(words: list[bytes] | list[str]) -> np.ndarray:
    """One 64-bit hash per word, equal on every machine and run."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes, in text order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = mix64(h * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n] + np.uint64(i + 1))
    return h
