"""Months in which a vendor that bills every month sent no invoice."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apflow.functions.dates import parse_date
from apflow.operators.names import cluster_key
from apflow.schema import INVOICE_FIELDS

#: Months without a gap that make a vendor a regular one.
REGULAR = 6


def missing_invoice_accruals(typed: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Vendor, ``missing_month`` and ``expected_total``, for months from that of ``first`` to that of ``last``.

    A month is missing if the vendor billed in each of the six months before it, but not in the month itself.
    Their mean total is what to expect.  Rows equal in all fields count once.

    Invoices are summed by vendor and month before the window, which therefore
    sees one row for each month, however large the vendor.
    """
    billed = typed.select(*INVOICE_FIELDS).distinct().select(
        cluster_key(F.col("invoicevendorname")).alias("vendor"),
        F.trunc(parse_date(F.col("invoicedate")), "month").alias("month"),
        "invoicetotal",
    )
    months = billed.where("vendor is not null and month is not null").groupBy("vendor", "month").agg(F.sum("invoicetotal").alias("total"))
    in_order = Window.partitionBy("vendor").orderBy("month")
    regular = months.select(
        "vendor",
        F.add_months("month", 1).alias("missing_month"),
        F.lead("month").over(in_order).alias("next"),
        (F.lag("month", REGULAR - 1).over(in_order) == F.add_months("month", 1 - REGULAR)).alias("regular"),
        (F.sum("total").over(in_order.rowsBetween(1 - REGULAR, 0)) / REGULAR).alias("expected_total"),
    )
    examined = F.col("missing_month").between(F.trunc(F.lit(first), "month"), F.lit(last))
    absent = F.col("next").isNull() | (F.col("next") > F.col("missing_month"))
    return regular.where(F.col("regular") & absent & examined).select("vendor", "missing_month", "expected_total")
