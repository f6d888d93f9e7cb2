"""Prepare a training corpus from raw documents, stage by stage.

Documents without a recognisable language go; repeated lines are removed; one
document of each group of near copies stays; the sources are mixed to their
target weights; and the result is packed into training sequences. Every stage
but the last takes and returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.language import UNKNOWN, identify, learn
from ordersmith.llm.mixing import take_mix
from ordersmith.llm.near_documents import drop_near_copies
from ordersmith.llm.near_lines import drop_repeated_lines
from ordersmith.llm.packing import pack_documents
from ordersmith.session import freed_shuffles, remove_own, work_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; fill missing labels with the predicted language.

    Texts that are null, empty or without a letter go. Repeated rows and ids are judged one by one."""
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = identify(rows, learn(docs)).where(F.col("lang_pred") != UNKNOWN)
    label = F.coalesce("row.lang", "lang_pred")
    return found.select(*[(label if c == "lang" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus, and documents made of nothing else.

    Of equal lines the first by id and place stays. Rows equal in every column are one
    document here. Null and empty texts have no lines and stay."""
    return drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, a missing id first.

    Of rows equal in every column one stays. Null and empty texts are copies of nothing and stay."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that each source reaches its target; one that is taken several times gives several rows.

    A missing source is a source of its own. Documents without words may go or stay, whatever the targets."""
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens: one row per piece.

    Null and empty texts are an end token alone. Repeated rows are packed each for itself."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared work folder and read again.

    Only the last result stays there: a stage's is removed once the next one is complete."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        with freed_shuffles(spark):
            result.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_own(spark, f"{folder}/{number - 1}")
    return docs
