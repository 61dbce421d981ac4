"""Column-to-column helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and Catalyst can fold, prune and push them down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of the trip files' timestamps: 'YYYY-MM-DD HH:MM:SS'.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?![\s\S])"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text into a zone-free timestamp.

    The value is read as wall-clock time (``timestamp_ntz``), so a time inside
    a daylight-saving gap keeps its hour whatever the session time zone.
    Empty, NULL, malformed or impossible text (2024-02-30, 25:61) gives NULL
    instead of failing the load.
    """
    c = _col(c)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def truncate_day(ts: str | Column) -> Column:
    """Round a zone-free timestamp down to midnight, staying zone-free."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def truncate_hour(ts: str | Column) -> Column:
    """Start of the hour of a zone-free timestamp, staying zone-free."""
    return truncate_day(ts) + F.make_dt_interval(hours=F.hour(_col(ts)))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs; inner text, case and
    accents stay.  ``F.trim`` alone would leave tabs."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def standard_status(c: str | Column) -> Column:
    """Trim spaces and tabs and lower-case a status label."""
    return F.lower(trim_ws(c))


def eq_flag(a: str | Column, b: str | Column) -> Column:
    """1 when both sides are equal, else 0 -- also when either is NULL."""
    return F.when(_col(a) == _col(b), F.lit(1)).otherwise(F.lit(0))


def multiply(a: str | Column, b: str | Column, scale: int = 2) -> Column:
    """Product of two numbers rounded half up to ``scale`` places; NULL in,
    NULL out."""
    return F.round(_col(a) * _col(b), scale)


def tag_bands(value: str | Column, bounds: Sequence[tuple[object, str]], top: str) -> Column:
    """Put a value in a band.

    ``bounds`` lists ``(upper_bound, label)`` in ascending order; each upper
    bound is exclusive, values at or above the last bound get ``top`` and a
    NULL value gives NULL.
    """
    value = _col(value)
    expr = None
    for bound, label in bounds:
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.when(value.isNotNull(), F.lit(top))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top)))


def wallclock_literal(value) -> Column:
    """A literal that keeps a Python datetime as zone-free wall-clock time.

    ``F.lit`` on a naive datetime makes a zoned timestamp, which shifts when
    the session time zone differs from the machine's.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)
