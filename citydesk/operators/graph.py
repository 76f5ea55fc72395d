"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.session import work_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of links.

    ``links`` has ``a`` and ``b``, one type, never null; nodes without links don't appear.
    Each round hangs every root on its smallest neighbouring root, follows those pointers to
    their end, and keeps only links between different roots.  Nodes are joined with one row
    per root, so a node with very many links is a skewed join, which Spark can split.
    """
    work_root(links.sparkSession)
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links = links.checkpoint()
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        hung = links.groupBy(F.col("b").alias("root")).agg(F.min("a").alias("next")).checkpoint()
        while True:  # pointers lead to smaller nodes, so they end
            onward = hung.select(F.col("root").alias("next"), F.col("next").alias("further"))
            jumped = hung.join(onward, "next", "left").select(
                "root", F.coalesce("further", "next").alias("next"), F.col("further").isNotNull().alias("moved")
            ).checkpoint()
            hung = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        roots = roots.join(hung, "root", "left").select("node", F.coalesce("next", "root").alias("root")).checkpoint()
        left = hung.select(F.col("root").alias("a"), F.col("next").alias("to_a"))
        right = hung.select(F.col("root").alias("b"), F.col("next").alias("to_b"))
        links = (
            links.join(left, "a", "left")
            .join(right, "b", "left")
            .select(F.coalesce("to_a", "a").alias("x"), F.coalesce("to_b", "b").alias("y"))
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
    return roots
