"""Calendar parts and elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def hours_between(start, end) -> Column:
    """Whole hours elapsed from ``start`` to ``end``, truncated toward zero.

    Elapsed time, not clock boundaries: microsecond arithmetic is immune to
    daylight-saving shifts and keeps fractions.  NULL when either side is NULL;
    negative when ``end`` precedes ``start``.
    """
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    # ``div`` is integral division truncating toward zero; NULL in, NULL out.
    return F.call_function("div", diff, F.lit(MICROS_PER_HOUR)).cast("long")


def fractional_hours(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a double, to the microsecond."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return diff.cast("double") / F.lit(float(MICROS_PER_HOUR))


def date_key(d) -> Column:
    """Integer ``YYYYMMDD`` of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def date_parts(d) -> dict[str, Column]:
    """Year, quarter and month of a date, as longs."""
    d = _col(d)
    return {
        "year": F.year(d).cast("long"),
        "quarter": F.quarter(d).cast("long"),
        "month": F.month(d).cast("long"),
    }


def date_names(d) -> dict[str, Column]:
    """Full English month and weekday names of a date."""
    d = _col(d)
    return {
        "month_name": F.date_format(d, "MMMM"),
        "day_of_week": F.date_format(d, "EEEE"),
    }


def weekend_flag(d) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)
