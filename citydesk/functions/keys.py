"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands in for a NULL part, so that (a, NULL) and (NULL, a) hash apart.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

#: Separator between key parts.
SEPARATOR = "-"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """Lowercase hex MD5 of the parts cast to text, NULL parts replaced by
    ``NULL_TOKEN``, joined by ``-``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
