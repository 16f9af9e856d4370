"""Invoice date texts and the receipt lag.

Dates arrive as text in mixed shapes (``MM/dd/yyyy``, ``M/d/yyyy``,
``MM-dd-yyyy``, with stray spaces, times or two-digit years).  The rule:
month digits, a separator ``/`` or ``-``, day digits, the same separator and
year digits, with spaces or tabs allowed before each number; any trailing text
is ignored.  The year is read literally (``19`` is year 19)
and the three numbers must form a real proleptic Gregorian date, otherwise
the result is NULL.  The rule does not depend on the session's date-parser
policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[ \t]*([0-9]+)([/-])[ \t]*([0-9]+)\2[ \t]*([0-9]+)"

#: The last year whose days all fit Spark's date type.
LAST_YEAR = 5_881_579


def _real_date(numbers: Column) -> Column:
    """The date of a list of month, day and year; NULL if there is no such day."""
    month, day, year = (F.get(numbers, i) for i in range(3))
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    last_day = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    real = month.between(1, 12) & day.between(1, last_day) & year.between(0, LAST_YEAR)
    return F.when(real, F.make_date(year, month, day))


def parse_date(text: Column) -> Column:
    """Parse a date text by the invoice date rule; NULL if it does not fit.

    One regular-expression match takes the leading ``month sep day sep year``
    prefix; its spaces are dropped and it is split at the separator.  The numbers
    are handed to a lambda, so they are computed once however many times the rule names them.
    """
    prefix = F.translate(F.regexp_extract(text, DATE_PATTERN, 0), " \t", "")
    numbers = F.transform(F.split(F.translate(prefix, "-", "/"), "/"), lambda part: part.try_cast("int"))
    return F.get(F.transform(F.array(numbers), _real_date), 0)


def is_bad_date(text: Column) -> Column:
    """True where the text is present but does not parse as a date."""
    return text.isNotNull() & parse_date(text).isNull()


def month_lag(received: Column, invoiced: Column) -> Column:
    """Signed months from invoice to receipt, fractional part in 31sts, 8 places."""
    return F.months_between(received, invoiced, True)


def receipt_lag_years(received: Column, invoiced: Column) -> Column:
    """Signed time in years between invoice date and receipt."""
    return month_lag(received, invoiced) / 12


def is_late(received: Column, invoiced: Column) -> Column:
    """True when received more than one year after the invoice date.

    That is ``receipt_lag_years > 1``: with ``m`` the difference in calendar
    months, a pair is late when ``m > 12``, or when ``m = 12``, the receipt's
    day is later and the two dates are not both month ends.  The month lag
    references each date once, so a filter pushed below the projection that
    parses the dates still parses each text once.  NULL dates give false.
    """
    return F.coalesce(month_lag(received, invoiced) > 12, F.lit(False))


def is_late_by_calendar(received: Column, invoiced: Column) -> Column:
    """The same rule as ``is_late``, written with calendar months and days."""
    m = (F.year(received) - F.year(invoiced)) * 12 + F.month(received) - F.month(invoiced)
    both_month_ends = (received == F.last_day(received)) & (invoiced == F.last_day(invoiced))
    late = (m > 12) | ((m == 12) & (F.dayofmonth(received) > F.dayofmonth(invoiced)) & ~both_month_ends)
    return F.coalesce(late, F.lit(False))


def lag_days(received: Column, invoiced: Column) -> Column:
    """Days from invoice date to receipt; negative when received earlier."""
    return F.datediff(received, invoiced)
