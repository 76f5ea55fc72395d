"""Turns a table of documents into training sequences, stage by stage.

``STAGES`` lists each stage's name and function of ``(spark, docs, source_dir)``.  A stage gets
what the one before it wrote.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm import line_dedup, minhash, packing, pii, toxicity
from citydesk.llm.queries import read
from citydesk.llm.text import free_name
from citydesk.llm.tokens import tokenizer_text
from citydesk.session import scratch_path


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns, with n_chars made to fit the changed text."""
    return docs.select(*(F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes documents that are likelier toxic than not, by a model learned from ``labels``."""
    model = toxicity.learn(docs, read(spark, source_dir, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.score_documents(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes lines that 3 or more documents hold from all but one of them."""
    return _measured(line_dedup.dedup_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % or more of its shingles."""
    dropped = minhash.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces identifiers by their kind in brackets."""
    return _measured(pii.redact(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences; one row per piece, with its ids."""
    return packing.pack_documents(docs, tokenizer_text("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last stage's result; every stage's output stays in the shared work folder."""
    docs = read(spark, source_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
