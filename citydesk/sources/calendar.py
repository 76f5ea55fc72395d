"""Generated calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = "2010-01-01"
CALENDAR_END = "2030-01-01"  # exclusive


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One ``date_day`` per day from ``start`` up to, not including, ``end``.

    Built from ``spark.range`` so its size is known to the optimizer (and it is
    broadcast when joined); no data is read.
    """
    d0 = dt.date.fromisoformat(start)
    n = (dt.date.fromisoformat(end) - d0).days
    return spark.range(max(n, 0)).select(
        F.date_add(F.lit(d0), F.col("id").cast("int")).alias("date_day")
    )
