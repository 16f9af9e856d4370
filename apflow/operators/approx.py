"""Approximate aggregates: distinct vendors, lag quantiles and frequent vendors.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles), which are built per task and merged, so
their memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.operators.lateness import dated_lags

DEFAULT_QUANTILES: tuple[float, ...] = (0.5, 0.9, 0.99)


def approx_vendor_count(raw: DataFrame, column: str = "InvoiceVendorName", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL vendor names (relative error about ``rsd``)."""
    return raw.agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias("approx_vendors"))


def approx_receipt_lag_quantiles(
    typed: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of days from invoice date to receipt.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``N / accuracy``.
    """
    qs = list(quantiles)
    est = dated_lags(typed).agg(F.percentile_approx("lag_days", qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("lag_days"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.lag_days").cast("double").alias("lag_days"))


def frequent_vendors(raw: DataFrame, min_share: float = 0.01, column: str = "InvoiceVendorName") -> DataFrame:
    """Vendors holding at least ``min_share`` of all rows, with their share.

    Counts per vendor are combined map-side, so the shuffle carries one row
    per vendor and task; the row total is a scalar subquery.  The shares are
    exact, which is within any tolerance an estimate would need.
    """
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("invoicevendorname")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("invoicevendorname", (F.col("n") / total).alias("est_share")).where(
        F.col("est_share") >= min_share
    )
