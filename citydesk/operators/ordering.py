"""Positions in a total order, without bringing the rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.session import work_root


def with_position(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add each row's place under ``order``, from 1.

    Rows are dealt by ranges of the order and sorted within them; a row's place is the number of
    rows in the ranges before its own plus its place there.  The sorted rows are written to the
    checkpoint folder, since ranges drawn anew could differ.
    """
    work_root(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))  # one row per task of the sort
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(before), "_range").withColumn(name, position).drop("_range", "_at", "_before")
