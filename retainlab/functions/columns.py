"""Column expressions shared by the retention jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(col: str | Column) -> Column:
    """A text label trimmed and lower-cased; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def as_date(value: str | dt.date) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a ``date``."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def days_before(snapshot: str | dt.date, col: str | Column) -> Column:
    """Whole days from a date column to the snapshot (``ago``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(as_date(snapshot), c)


def clip(c: Column, lo: float, hi: float) -> Column:
    """``c`` bounded to [lo, hi]; NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds (NULL counts as not holding), as bigint."""
    return F.count(F.when(cond, F.lit(1)))


def sum_where(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 with no such row."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))


def round_half_up(c: Column, places: int) -> Column:
    """Decimal rounding with halves away from zero, as a double."""
    return F.round(c, places).cast("double")
