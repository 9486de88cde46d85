"""Typing of landed text: numbers, integers and month/day/year dates.

Each parser first cleans the text (see ``text.clean``) and then accepts only a
strict grammar, so Spark's lenient casts (``1d``, ``0x1p3``, year ``0000``) never
leak through. Anything that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.functions.text import clean

# A decimal number in ASCII: optional sign, digits with an optional point and
# fraction (or a point and a fraction), then an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Month and day with one or two digits, a four-digit year, separated by slashes.
MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

_TWO_POW_63 = 9.223372036854775808e18


def parse_clean_number(text: Column) -> Column:
    """Already-clean text to the nearest double; NULL outside the grammar or when the
    value overflows to infinity."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_number(c: str | Column) -> Column:
    """Text to the nearest double; NULL for anything outside the grammar.

    Values that overflow to infinity are NULL too.
    """
    return parse_clean_number(clean(c))


def truncate_to_long(value: Column) -> Column:
    """A double truncated toward zero into a 64-bit integer; NULL when it does not fit."""
    fits = (value >= F.lit(-_TWO_POW_63)) & (value < F.lit(_TWO_POW_63))
    return F.when(fits, value.try_cast("long"))


def parse_integer(c: str | Column) -> Column:
    """Text parsed as a number, then truncated toward zero into a 64-bit integer.

    ``2.9`` gives 2, ``-2.9`` gives -2, ``1.5e1`` gives 15. NULL when the text does
    not parse or the value does not fit in 64 bits.
    """
    return truncate_to_long(parse_number(c))


def parse_clean_month_day_year(text: Column) -> Column:
    """Already-clean ``M/d/yyyy`` text to a date, else NULL."""
    shaped = text.rlike(MONTH_DAY_YEAR_PATTERN) & ~text.endswith("/0000")
    return F.when(shaped, F.try_to_date(text, "M/d/yyyy"))


def parse_month_day_year(c: str | Column) -> Column:
    """``M/d/yyyy`` text (leading zeros optional) to a date, else NULL.

    Rejects two-digit years, ISO dates, trailing text, impossible calendar dates
    and year 0000.
    """
    return parse_clean_month_day_year(clean(c))
