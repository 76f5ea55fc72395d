"""Comparing whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row, the same only for rows with equal values: each value is written with
    its length, NULL without one.  Columns are text, numbers, booleans, dates or timestamps."""

    def written(name: str, kind: str) -> Column:
        value = F.col(name)
        if kind in ("double", "float"):
            value = value + F.lit(0).cast(kind)  # -0.0 equals 0.0
        text = value.cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*(written(name, kind) for name, kind in df.dtypes)), 256))


def bag_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_removed``.

    Tables are bags of rows: a row counts as often as it occurs, NULL equals NULL, and a changed
    row is one removed and one added.  Rows are shuffled as digests, which are far shorter, and
    each distinct one has one signed count; neither table is sorted or joined.
    """
    after = after.select(*before.columns)
    old, new = F.sum("_before").alias("_before"), F.sum("_after").alias("_after")
    side = lambda df, *counts: df.select(row_digest(df).alias("_row"), *(F.lit(n).alias(c) for n, c in zip(counts, ("_before", "_after"))))
    sides = side(before, 1, 0).unionByName(side(after, 0, 1))
    change = F.col("_after") - F.col("_before")
    total = lambda count: F.coalesce(F.sum(count), F.lit(0)).cast("long")
    return sides.groupBy("_row").agg(old, new).agg(
        total(F.col("_before")).alias("rows_before"),
        total(F.col("_after")).alias("rows_after"),
        total(F.greatest(change, F.lit(0))).alias("rows_added"),
        total(F.greatest(-change, F.lit(0))).alias("rows_removed"),
    )
