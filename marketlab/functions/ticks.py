"""Column expressions that read one raw tick line ``yyyyMMdd:HH:mm:ss.ffffff,price,volume``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field layout of the time stamp: date, then hour, minute, second and 1-6 fraction digits.
STAMP_PATTERN = r"^(\d{4})(\d{2})(\d{2}):(\d{2}):(\d{2}):(\d{2})\.(\d{1,6})$"
# A plain decimal number: optional sign, digits with an optional point, no exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
MICROS_PER_DAY = 86_400_000_000


# White space stripped from both ends of a field, carriage return included.
FIELD_SPACE = " \t\r\n\f\u000b"


def trimmed(c: Column) -> Column:
    """Strip white space, carriage returns included, from both ends."""
    return F.btrim(c, F.lit(FIELD_SPACE))


def plain_number(t: Column) -> Column:
    """A trimmed field as a double, null unless it is a plain decimal number."""
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def stamp_micros(t: Column, years: tuple[int, int] = (2001, 2015)) -> Column:
    """Microseconds since the epoch (UTC) of a trimmed tick time stamp, null when malformed.

    The layout is checked by one regular expression; the fields then sit at
    fixed positions and are combined with integer arithmetic.  The calendar is
    real (the day must exist in its month), the year lies in ``years``
    inclusive, and hour, minute and second are 00-23, 00-59 and 00-59.
    """

    def num(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    year, month, day = num(1, 4), num(5, 2), num(7, 2)
    hour, minute, second = num(10, 2), num(13, 2), num(16, 2)
    frac = F.rpad(F.substring(t, 19, 6), 6, "0").try_cast("long")
    fields_ok = (
        year.between(years[0], years[1])
        & month.between(1, 12)
        & (day >= 1)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    first_of_month = F.make_date(year, month, F.lit(1))
    day_ok = day <= F.dayofmonth(F.last_day(first_of_month))
    days = F.unix_date(F.date_add(first_of_month, day - 1)).cast("long")
    micros = (
        days * MICROS_PER_DAY
        + hour.cast("long") * 3_600_000_000
        + minute.cast("long") * 60_000_000
        + second.cast("long") * 1_000_000
        + frac
    )
    return F.when(t.rlike(STAMP_PATTERN), F.when(fields_ok, F.when(day_ok, micros)))


def utc_date(micros: Column) -> Column:
    """Calendar date (UTC) of a microsecond instant, independent of the session clock."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
