"""Keep one row per key: the latest version, or the best representative.

Both are ``row_number() = 1`` over a window partitioned by the key.  Catalyst
turns that filter into a partial ``WindowGroupLimit`` that runs *before* the
shuffle, so each map task sends at most one row per key: a key holding a third
of all rows costs one row per map task in the exchange, not a third of the data
in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_number"


def top_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``.

    ``order`` must be a total order on the rows that can differ in the output,
    otherwise the winner is arbitrary; callers add tie-breaks.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """The most recently loaded row per key: greatest ``version_col``, then the
    ``tiebreak`` columns ascending with NULLs last."""
    order = [F.col(version_col).desc()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return top_row_per_key(df, keys, order)


def nan_as_null(c: str) -> Column:
    """A double column with NaN mapped to NULL, for orderings where NaN must not win."""
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One representative row per group, the first under ``order``."""
    return top_row_per_key(df, keys, order)


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct value combinations; NULL is kept as a member and equals NULL.
    Planned as a partial (map-side) and a final hash aggregate."""
    return df.select(*cols).distinct()
