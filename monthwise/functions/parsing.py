"""Strict parsing of feed strings into numbers and dates. Invalid values become null."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_date, when

# Spark's built-in casts are too permissive for feeds: they accept "4.1d", "NaN" and "2020-1".
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"
MONTH_PERIOD_PATTERN = r"\AM(?:0[1-9]|1[0-2])\z"


def is_finite(number: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    The check is a range predicate so that Spark can push it down to Parquet scans.
    """
    return number.between(-sys.float_info.max, sys.float_info.max)


def coerce_numeric(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, exponent and space padding."""
    number = text.try_cast("double")
    return when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def coerce_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null if it is not a valid date."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def coerce_text(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def coerce(text: Column, type_name: str) -> Column:
    """Convert text to a ``date``, ``double`` or ``string`` column using the parsers above."""
    return {"date": coerce_date, "double": coerce_numeric, "string": coerce_text}[
        type_name
    ](text)


def period_to_date(year: Column, period: Column) -> Column:
    """Return the first day of a reporting month, e.g. 2020-02-01 for ``"2020"`` and ``"M02"``.

    Non-monthly periods (quarters, half years and the annual average ``M13``) return null.
    """
    return when(
        year.rlike(YEAR_PATTERN) & period.rlike(MONTH_PERIOD_PATTERN),
        make_date(year.try_cast("int"), period.substr(2, 2).try_cast("int"), lit(1)),
    )
