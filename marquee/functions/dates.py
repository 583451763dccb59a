"""Column expressions for ids, dates and rating times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DIGITS_ID = r"^[0-9]{1,18}\z"
DIGITS = r"^[0-9]+\z"

#: The last second of the year 9999.
LAST_SECOND = 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def catalogue_id(c: Column | str) -> Column:
    """The id as a bigint when it is 1 to 18 ASCII digits, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_ID), c.cast("bigint"))


def parse_date(c: Column | str) -> Column:
    """A valid ``YYYY-MM-DD`` calendar date, else null (``1995``, ``TBA``, ``''``)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def rating_time(c: Column | str) -> Column:
    """Parse a feed timestamp: Unix seconds as digits, or ``YYYY-MM-DD HH:MM:SS`` in UTC.

    Anything else, null and times after the year 9999 included, gives null. The result does not depend on
    the session time zone.
    """
    c = _col(c)
    number = c.try_cast("bigint")
    seconds = F.when(c.rlike(DIGITS) & (number <= LAST_SECOND), F.timestamp_seconds(number))
    text = F.when(
        c.rlike(DATE_TIME),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )
    return F.coalesce(seconds, text)


def nearest_decade(year: Column | str) -> Column:
    """Round a year to the nearest multiple of ten, halves to even (1985 -> 1980)."""
    return F.bround(_col(year).cast("int"), -1).cast("int")


def year_start(year: Column | str) -> Column:
    """1 January of the given year."""
    return F.make_date(_col(year).cast("int"), F.lit(1), F.lit(1))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
