"""The corpus operators applied to the tables of a table root.

Each function takes ``(spark, root)`` and covers every row and whole text of its
table.  Long outputs are reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm import (byte_pairs, copies, fill_middle, language_model, mixing, near_copies, pieces, quality, repeats,
                          resampling, secrets, toxicity)
from lastmile.llm.common import read

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without 400-byte strings that occur elsewhere."""
    return repeats.remove_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    return pieces.encode_documents(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts of the three basic kinds, a digest of them, and all spans."""
    found = secrets.find_secrets(read(spark, root, "documents"))
    basic = [r.kind for r in secrets.BASE_RULES]
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in basic]
    return found.select("doc_id", *counts,
                        F.sha2(secrets.joined(F.filter("spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
                        secrets.joined(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_report(read(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learnt from labels outside the held-out fold."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 5) == 0
    model = toxicity.train(docs, read(spark, root, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict for each document."""
    return quality.judge_quality(read(spark, root, "documents")).drop("row_key")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return copies.copy_groups(read(spark, root, "documents")).drop("row_key")


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """The component of similar documents that each belongs to, by pairs of words."""
    return near_copies.near_copies(read(spark, root, "documents"), size=2).drop("row_key")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of each document, learnt from those outside the held-out fold."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 7) == 2
    model = language_model.LanguageModel(docs.filter(~held_out | F.col("doc_id").isNull()))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of each document: its parts' lengths, and digests of the new and the restored text."""
    texts = fill_middle.fill_in_middle(read(spark, root, "documents"))
    prefix, middle = fill_middle.part_lengths(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", prefix.alias("prefix_chars"), middle.alias("middle_chars"),
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a draw of one in twenty takes to resemble the benchmark texts, with every document's score."""
    return resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def byte_pair_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text decoded from them, as digests.

    The ranks lie in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = byte_pairs.BytePairs.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    texts = byte_pairs.decode_documents(byte_pairs.encode_documents(read(spark, root, "documents"), vocabulary), vocabulary)
    return texts.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
