"""Column-level helpers.  Each returns a ``pyspark.sql.Column`` built from
built-in functions, so it stays inside whole-stage code generation."""

from citydesk.functions.casts import lenient_double, lenient_timestamp, strict_double, strict_timestamp
from citydesk.functions.dates import (
    date_key,
    date_names,
    date_parts,
    hours_between,
    fractional_hours,
    weekend_flag,
)
from citydesk.functions.keys import NULL_TOKEN, surrogate_key

__all__ = [
    "NULL_TOKEN",
    "surrogate_key",
    "strict_double",
    "strict_timestamp",
    "lenient_double",
    "lenient_timestamp",
    "hours_between",
    "fractional_hours",
    "date_key",
    "date_parts",
    "date_names",
    "weekend_flag",
]
