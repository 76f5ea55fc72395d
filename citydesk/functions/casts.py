"""Strict and lenient typing of the feed's text values.

Strict casts rely on ANSI mode (see ``citydesk.session``): a value that does not
parse raises and fails the job.  Lenient casts turn such a value into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the feed writes timestamps and numbers.  Spark's casts accept more: fewer decimals of a
#: second, edge spaces, hexadecimal numbers and type suffixes as in ``1.5d``.
TIMESTAMP_TEXT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"
NUMBER_TEXT = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _written(c: Column, form: str, typed: Column) -> Column:
    """The typed value of text in the given form; other text raises, NULL stays NULL."""
    return F.when(c.isNull() | c.rlike(form), typed).otherwise(F.raise_error(F.concat(F.lit("unexpected text: '"), c, F.lit("'"))))


def strict_double(c) -> Column:
    """Text to double; NULL stays NULL, anything that is no plain number (the empty string too) raises."""
    return _written(_col(c), NUMBER_TEXT, _col(c).cast("double"))


def strict_timestamp(c) -> Column:
    """Feed text ``yyyy-MM-ddTHH:mm:ss.SSS`` to a UTC timestamp; anything else raises."""
    return _written(_col(c), TIMESTAMP_TEXT, _col(c).cast("timestamp"))


def lenient_double(c) -> Column:
    """Like :func:`strict_double` but unparsable text becomes NULL."""
    return F.when(_col(c).rlike(NUMBER_TEXT), _col(c).try_cast("double"))


def lenient_timestamp(c) -> Column:
    """Like :func:`strict_timestamp` but unparsable text becomes NULL."""
    return F.when(_col(c).rlike(TIMESTAMP_TEXT), _col(c).try_cast("timestamp"))
