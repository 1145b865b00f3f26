"""Time conversions between epoch milliseconds, days and text.

All conversions that label data in UTC use integer arithmetic or
``timestamp_ntz`` values, so the results are the same whatever the session
time zone is.  Business times in the fact streams are wall-clock text at a
fixed offset (the source systems run at +08:00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SOURCE_OFFSET = "+08:00"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_day(ms: Column) -> Column:
    """Epoch ms -> the UTC calendar date."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_wallclock(ms: Column) -> Column:
    """Epoch ms -> timestamp_ntz holding the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def utc_text(ms: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Epoch ms -> UTC text such as '2024-03-04 00:05:00'."""
    return F.date_format(utc_wallclock(ms), fmt)


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def instant(ms: Column) -> Column:
    """Epoch ms -> TIMESTAMP (an instant)."""
    return F.timestamp_millis(ms)


def local_text_to_ms(text: Column, offset: str = SOURCE_OFFSET) -> Column:
    """'yyyy-MM-dd HH:mm:ss' wall-clock text at a fixed offset -> epoch ms; null if unreadable."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit(DATETIME_FORMAT + "XXX"))
    return F.when(ok, F.unix_millis(parsed))


def date_part(text: Column) -> Column:
    """The date in the first ten characters of business-time text; null if unreadable."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def whole_years(birthday_text: Column, as_of: Column) -> Column:
    """Whole 365-day periods from a 'yyyy-MM-dd' birthday to ``as_of`` (a date)."""
    born = F.when(birthday_text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(birthday_text, "yyyy-MM-dd"))
    return (F.datediff(as_of, born) / F.lit(365)).cast("int")


def received_day(col: Column, dtype: str) -> Column:
    """UTC date of a broker timestamp column, whether stored as TIMESTAMP or TIMESTAMP_NTZ."""
    if dtype == "timestamp_ntz":
        return F.to_date(col)
    return utc_day(F.unix_millis(col))
