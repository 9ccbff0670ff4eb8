"""Small column expressions shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def blank_text(c: str | Column) -> Column:
    """Value as text with null as ''. Numbers keep their plain decimal form."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def null_if_blank(c: str | Column) -> Column:
    """'' becomes null; other values are unchanged."""
    c = col_of(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def iso_millis_z(ts: str | Column) -> Column:
    """ISO-8601 text with milliseconds and a Z suffix (the session runs in UTC)."""
    return F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def round_half_up_pct(count: Column, total: Column) -> Column:
    """Whole percentage of count in total: divide first in doubles, halves up; 0 when total is 0."""
    ratio = count.cast("double") / total.cast("double") * F.lit(100.0)
    return F.when(total == 0, F.lit(0)).otherwise(F.floor(ratio + F.lit(0.5)).cast("int"))
