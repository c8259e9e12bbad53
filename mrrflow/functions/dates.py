"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar day of an instant in the reporting zone ``tz``."""
    if tz.upper() == "UTC":
        return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))
    # The cast reads the instant's wall clock in the session zone, and the conversion moves that wall
    # clock from the session zone to ``tz``, so the session zone cancels out.
    return F.to_date(F.convert_timezone(None, F.lit(tz), ts.cast("timestamp_ntz")))


def localize_dates(df, columns, tz: str = "UTC", suffix: str = "_date"):
    """Add ``<column><suffix>``, the calendar day in ``tz``, for each instant column."""
    for c in columns:
        df = df.withColumn(f"{c}{suffix}", local_date(F.col(c), tz))
    return df


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant's UTC day, as a long."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS))


def add_days_micros(ts: Column, days: int) -> Column:
    """``ts`` plus ``days`` days of exactly 24 hours (negative to subtract)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(days * DAY_MICROS))


def date_as_utc_midnight(d: Column) -> Column:
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(DAY_MICROS))


def utc_instant(value: dt.datetime) -> Column:
    """A literal instant; naive datetimes are read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_spine(spark, start: dt.date, end: dt.date, name: str = "date"):
    """One row per day from ``start`` to ``end`` inclusive (a calendar-sized table)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def instant_text(ts: Column) -> Column:
    """An instant as ``2026-06-30 09:05:00.000000`` in UTC, whatever the session's time zone."""
    micros = F.unix_micros(ts)
    seconds = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))
    text = F.format_string(
        "%s %02d:%02d:%02d.%06d",
        local_date(ts).cast("string"),
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
        F.pmod(micros, F.lit(1_000_000)),
    )
    return F.when(ts.isNotNull(), text)
