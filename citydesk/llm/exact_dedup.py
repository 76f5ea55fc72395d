"""Exact duplicates, with frequent texts split off before the shuffle.

A Misra-Gries sketch (``approx_top_k``) names digests that may be frequent.  Their winners are
found exactly, from one partial row per task and digest, and sent to every task, which settles
those rows in place.  Only the other digests are shuffled; none of them can be very frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.llm.text import lower_ascii, whole_text
from citydesk.session import work_root


def exact_duplicates(docs: DataFrame, frequent: int = 1000, counters: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty.  Of
    equal texts the row with the largest doc_id stays; a repeated row of that doc_id stays
    too, and so do all rows of a group in which none has a doc_id (keep_id is then null).
    At most ``frequent`` digests are broadcast; the sketch holds ``counters`` of them.
    """
    work_root(docs.sparkSession)
    hashed = docs.select(
        F.col("doc_id"), F.sha2(lower_ascii(whole_text()), 256).alias("text_sha256")
    ).checkpoint()
    heavy = (
        hashed.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {counters})").alias("top"))
        .select(F.explode("top").alias("top"))
        .where("top.count > 1")
        .select(F.col("top.item").alias("text_sha256"))
    )
    winners = (
        hashed.join(F.broadcast(heavy), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    split = hashed.join(F.broadcast(winners), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    settled = split.where("group_size IS NOT NULL")
    rest = (
        split.where("group_size IS NULL")
        .withColumn("keep_id", F.max("doc_id").over(same))
        .withColumn("group_size", F.count("*").over(same))
    )
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
