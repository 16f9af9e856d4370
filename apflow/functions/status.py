"""Invoice statuses and their sign in net turnover."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apflow.functions.text import normal_form

# Statuses that count in net turnover: paid adds, rejected and exception subtract.
PAID_STATUS = "Paid-in-Full"
NEGATIVE_STATUSES: tuple[str, ...] = ("Rejected", "Exception")
KNOWN_STATUSES: tuple[str, ...] = (PAID_STATUS, *NEGATIVE_STATUSES)


def net_contribution(status: Column, total: Column) -> Column:
    """+total for exactly 'Paid-in-Full', -total for 'Rejected' or 'Exception', else NULL."""
    return F.when(status == PAID_STATUS, total).when(status.isin(*NEGATIVE_STATUSES), -total)


def canonical_status(status: Column) -> Column:
    """The known status a text equals after trimming and ignoring case, else NULL."""
    n = normal_form(status)
    expr = None
    for s in KNOWN_STATUSES:
        expr = (F.when(n == s.lower(), F.lit(s)) if expr is None else expr.when(n == s.lower(), F.lit(s)))
    return expr


def is_status_variant(status: Column) -> Column:
    """True for a status that misses a known status only by case or white space."""
    return ~status.isin(*KNOWN_STATUSES) & canonical_status(status).isNotNull()
