"""From raw documents to training data, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, root)`` and
returns a DataFrame, which is written as Parquet and read again as the next
stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lastmile.llm.common import read, stored
from lastmile.llm.copies import drop_copies
from lastmile.llm.mixing import mix_documents
from lastmile.llm.near_copies import drop_near_copies
from lastmile.llm.pieces import encode_documents
from lastmile.llm.quality import keep_quality
from lastmile.llm.queries import PIECE_MODEL


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for, shuffled."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of a table root."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
