"""Parsing of source date formats, and date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of days in each month of a leap year.
_MAX_DAYS_IN_MONTH = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without the precision loss of casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def _has_eight_digits(number: Column) -> Column:
    return number.between(10_000_000, 99_999_999)


def parse_int_date(number: Column) -> Column:
    """Parse a yyyymmdd integer. Returns null unless it has eight digits and is a valid date.

    Arithmetic is several times faster than formatting the number and parsing the string.
    """
    year = integer_divide(number, 10_000)
    month = integer_divide(number, 100) % 100
    day = number % 100
    valid_for_month = day.between(
        1, F.get(F.lit(_MAX_DAYS_IN_MONTH), month.cast("int") - 1)
    )
    valid_for_year = (number % 10_000 != 229) | (
        year % F.when(year % 100 == 0, 400).otherwise(4) == 0
    )
    return F.when(
        _has_eight_digits(number) & valid_for_month & valid_for_year,
        F.make_date(year, month, day),
    )


def is_impossible_date(number: Column) -> Column:
    """Check whether an integer has eight digits but is not a valid yyyymmdd date, such as 20230229."""
    return (
        number.isNotNull() & _has_eight_digits(number) & parse_int_date(number).isNull()
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date string. Returns null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def nullify_future_date(day: Column, as_of: date) -> Column:
    """Replace dates after ``as_of`` with null."""
    return F.when(day <= date_literal(as_of), day)


def date_literal(day: date) -> Column:
    """Create a date literal that is independent of the Python and JVM time zones."""
    return F.lit(day.isoformat()).cast("date")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``, truncating after the subtraction."""
    return integer_divide(F.unix_micros(end) - F.unix_micros(start), 1_000_000)


def age_in_years(birthdate: Column, day: Column) -> Column:
    """Return the age in years as of ``day``. In non-leap years, a 29 February birthday falls on 1 March."""
    before_birthday = F.month(day) * 100 + F.dayofmonth(day) < F.month(
        birthdate
    ) * 100 + F.dayofmonth(birthdate)
    return F.year(day) - F.year(birthdate) - before_birthday.cast("int")


def month_index(day: Column) -> Column:
    """Return a sequential index of the calendar month, for computing differences in months."""
    return F.year(day) * 12 + F.month(day)
