"""Calendar-month arithmetic.

Labour rows are dated at month start and prices at month end, so series use ``ym``, the first day
of the month, as their join key.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, trunc


def month_key(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month, as a date."""
    return trunc(date_col, "month")


def shift_months(date_col: Column | str, months: Column | int) -> Column:
    """Truncate ``date_col`` to the first day of its month and add ``months``."""
    return add_months(month_key(date_col), months)


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year zero, so month offsets are a simple subtraction."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def add_months_to_date(base_date: date, months: int) -> date:
    """Shift a Python date like ``shift_months``, to build literal filters from job parameters."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
