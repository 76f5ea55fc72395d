"""Load-time filters and guards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyBatch(RuntimeError):
    """A batch that must hold rows holds none."""


def since_filter(df: DataFrame, col: str, since: dt.date | str) -> DataFrame:
    """Rows whose ISO text ``col`` is at or after midnight of ``since``; no upper
    bound.  ISO timestamps sort chronologically as text, so the filter stays a
    plain comparison that the Parquet reader can push down."""
    day = since.isoformat() if isinstance(since, dt.date) else since
    return df.where(F.col(col) >= F.lit(f"{day}T00:00:00"))


def lookback_filter(df: DataFrame, col: str, run_ts: dt.datetime, days: int = 1) -> DataFrame:
    """:func:`since_filter` from the UTC date ``days`` before ``run_ts``, so
    consecutive daily runs overlap."""
    return since_filter(df, col, (run_ts.date() - dt.timedelta(days=days)))


def stamp_load(df: DataFrame, loaded_at: dt.datetime, col: str = "_loaded_at") -> DataFrame:
    """Set the load stamp: one value for the whole batch."""
    return df.withColumn(col, F.lit(loaded_at).cast("timestamp"))


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fail the job on a NULL in any of ``cols`` (file readers do not enforce
    non-nullable fields); rows pass through unchanged otherwise."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{c} is required"))).otherwise(F.col(c)))
    return out


def require_non_empty(df: DataFrame) -> DataFrame:
    """Raise :class:`EmptyBatch` when ``df`` has no rows (runs one short job)."""
    if df.isEmpty():
        raise EmptyBatch("the batch holds no rows")
    return df
