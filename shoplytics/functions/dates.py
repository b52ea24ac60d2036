"""Calendar helpers that take days in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, as a date; null stays null."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def date_key(ts) -> Column:
    """The UTC day as the integer ``yyyyMMdd``; null stays null."""
    d = utc_day(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def date_parts(day) -> list[Column]:
    """Day of month, weekday (Sunday = 1 to Saturday = 7), day of year, month and year as longs."""
    d = _col(day)
    return [
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.dayofyear(d).cast("long").alias("day_of_year"),
        F.month(d).cast("long").alias("month"),
        F.year(d).cast("long").alias("year"),
    ]


def iso_utc(ts) -> Column:
    """ISO-8601 text in UTC: ``yyyy-MM-ddTHH:mm:ss``, ``.ffffff`` only when the microseconds are not
    zero, then ``+00:00``. Null stays null. Computed from the instant, so the session zone is moot."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    rem = micros - days * F.lit(MICROS_PER_DAY)
    secs = F.floor(rem / F.lit(1_000_000))
    frac = rem - secs * F.lit(1_000_000)

    def two(x):
        return F.lpad(x.cast("long").cast("string"), 2, "0")

    frac_text = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("long").cast("string"), 6, "0")))
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(secs / 60) % 60),
        F.lit(":"),
        two(secs % 60),
        F.coalesce(frac_text, F.lit("")),
        F.lit("+00:00"),
    )
