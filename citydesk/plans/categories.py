"""Complaint categories from a caller-supplied mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


OTHER = "Other"


def categorize(df: DataFrame, mapping: DataFrame, col: str = "complaint_type") -> DataFrame:
    """Add ``category`` from ``mapping`` (complaint_type, category), matched exactly;
    'Other' where the type is unmapped or NULL.

    The mapping is a hand-kept table, which Spark broadcasts by its size.
    """
    m = mapping.select(F.col("complaint_type").alias("__map_type"), F.col("category").alias("__map_category"))
    joined = df.join(m, df[col] == m["__map_type"], "left")
    return joined.withColumn("category", F.coalesce(F.col("__map_category"), F.lit(OTHER))).drop(
        "__map_type", "__map_category"
    )


def complaint_category(dim: DataFrame, mapping: DataFrame) -> DataFrame:
    """The complaint-type dimension with its category."""
    return categorize(dim, mapping).select("complaint_type_key", "complaint_type", "descriptor", "category")
