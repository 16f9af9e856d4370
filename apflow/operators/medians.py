"""Exact medians of groups of any size, and invoice totals far from their vendor's median."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apflow.operators.names import cluster_key
from apflow.schema import INVOICE_FIELDS
from apflow.session import stored

#: Groups up to this size are sorted whole; of larger ones only the values next to the middle.
SORTED_WHOLE = 10_000
#: How far from the middle those values reach, as a share of the group, and the accuracy that makes sure of it.
MARGIN, ACCURACY = 0.001, 10_000


def exact_median(rows: DataFrame, group: str, value: Column) -> DataFrame:
    """``group``, ``median`` and ``n`` of the non-NULL values; the mean of the middle two where their number is even.

    A first pass finds values shortly below and above the middle.  The second
    counts what lies below and sorts only what lies between, so a group
    that holds a third of all rows never has to fit one task.
    """
    values = rows.select(group, value.alias("x")).where(F.col("x").isNotNull())
    near = F.percentile_approx("x", [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY)
    found = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), near.alias("near"), F.min("x").alias("least"), F.max("x").alias("most"))
    small = F.col("n") <= SORTED_WHOLE
    ends = found.select(
        group,
        "n",
        F.when(small, F.col("least")).otherwise(F.get("near", 0)).alias("low"),
        F.when(small, F.col("most")).otherwise(F.get("near", 1)).alias("high"),
    )
    counted = values.groupBy(group, "x").agg(F.count(F.lit(1)).alias("times"))
    placed = counted.join(stored(ends, "median-ends"), group).where("x <= high")
    # What lies below is one row, so that the sorted rows are few.
    below = F.col("x") < F.col("low")
    placed = placed.groupBy(group, "n", F.when(~below, F.col("x")).alias("x")).agg(F.sum("times").alias("times"))
    up_to = F.sum("times").over(Window.partitionBy(group).orderBy(F.col("x").asc_nulls_first()))
    reached = placed.withColumn("up_to", up_to)
    lower = F.min(F.when(F.col("up_to") >= F.floor((F.col("n") + 1) / 2), F.col("x")))
    upper = F.min(F.when(F.col("up_to") >= F.floor(F.col("n") / 2) + 1, F.col("x")))
    return reached.groupBy(group, "n").agg(((lower + upper) / 2).alias("median")).select(group, "median", "n")


def unusual_invoice_totals(typed: DataFrame, times: float = 20.0, least_rows: int = 20) -> DataFrame:
    """Invoices whose total lies more than ``times`` the usual distance from their vendor's median.

    The usual distance is the median of all distances from the median.  Vendors
    are told by the cluster key of their names; those with fewer than ``least_rows``
    invoices are left out, rows equal in all fields count once, and only finite totals count.
    """
    total = F.col("invoicetotal")
    finite = (F.abs(total) < float("inf")) & ~F.isnan(total)
    rows = typed.select(*INVOICE_FIELDS).where(finite).distinct()
    rows = stored(rows.withColumn("_vendor", cluster_key(F.col("invoicevendorname"))).where("_vendor is not null"), "vendor-totals")
    medians = stored(exact_median(rows, "_vendor", total).where(F.col("n") >= least_rows), "vendor-medians")
    known = rows.join(medians.select("_vendor", F.col("median").alias("vendor_median")), "_vendor")
    distance = F.abs(total - F.col("vendor_median"))
    spreads = stored(exact_median(known, "_vendor", distance), "vendor-spreads")
    compared = known.join(spreads.select("_vendor", F.col("median").alias("vendor_spread")), "_vendor")
    return compared.where(distance > times * F.col("vendor_spread")).select(*INVOICE_FIELDS, "vendor_median", "vendor_spread")
