"""Calendar expressions: completed age, month keys, day buckets and elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _int_div(x: Column, n: int) -> Column:
    """Integer division truncating towards zero, like SQL's ``div``."""
    return F.when(x >= 0, F.floor(x / n)).otherwise(-F.floor(-x / n)).cast("long")


def calendar_age(birth: Column | str, as_of: Column | str) -> Column:
    """Calendar age between two dates as ``struct<years, months, days>``.

    ``borrow`` is 1 when the day of ``as_of`` is below the birthday's day, else 0.
    Total months = 12 * year difference + month difference - borrow; days = day
    difference + borrow * (days in the birthday's month); years = total months div 12
    and months the remainder.
    """
    b, a = _c(birth), _c(as_of)
    borrow = F.when(F.dayofmonth(a) < F.dayofmonth(b), F.lit(1)).otherwise(F.lit(0))
    total_months = F.lit(12) * (F.year(a) - F.year(b)) + (F.month(a) - F.month(b)) - borrow
    years = _int_div(total_months, 12)
    return F.struct(
        years.alias("years"),
        (total_months - years * 12).cast("int").alias("months"),
        (F.dayofmonth(a) - F.dayofmonth(b) + borrow * F.dayofmonth(F.last_day(b))).alias("days"),
    )


def completed_years(birth: Column | str, as_of: Column | str) -> Column:
    """Whole years of calendar age at ``as_of``."""
    return calendar_age(birth, as_of)["years"]


def scaled_fractional_age(birth: Column | str, as_of: Column | str) -> Column:
    """Fractional age ``years + months / 12 + days / 365`` multiplied by 4380 (= 12 * 365).

    The scaled value ``4380 * years + 365 * months + 12 * days`` is an exact integer, so
    sums and means of ages need no floating point until the final rounding.
    """
    age = calendar_age(birth, as_of)
    return (F.lit(4380) * age["years"] + F.lit(365) * age["months"]
            + F.lit(12) * age["days"]).cast("long")


def slash_date(col: Column | str) -> Column:
    """The date of a text written month/day/year, with one or two digits for month and day
    and four for the year; NULL for any other spelling and for days that don't exist."""
    spelled = _c(col).rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    return F.when(spelled, F.try_to_date(_c(col), "M/d/yyyy"))


def month_key(col: Column | str) -> Column:
    """``'YYYY-MM'`` of a date as ``slash_date`` reads it; NULL when it is none."""
    return F.date_format(slash_date(col), "yyyy-MM")


def day_bucket(col: Column | str) -> Column:
    """Midnight at the start of the day, as a timestamp without time zone."""
    return F.to_date(_c(col)).cast("timestamp_ntz")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))
