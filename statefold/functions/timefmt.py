"""Time stamping and rendering used by the state rows and log lines (UTC session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_millis(ts: Column) -> Column:
    """A timestamp truncated to whole milliseconds, as the state table stores it."""
    return F.date_trunc("millisecond", ts)


def created_at_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff``, the fraction omitted when it is zero."""
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def initial_details(ts: Column) -> Column:
    """The details a reset leaves: only ``created_at``."""
    return F.create_map(F.lit("created_at"), created_at_text(ts))


def log_time(ts: Column) -> Column:
    """``yyyy/MM/dd HH:mm:ss UTC+0000``: the log layouts' date format in UTC."""
    return F.concat(F.date_format(ts, "yyyy/MM/dd HH:mm:ss"), F.lit(" UTC+0000"))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
