"""Vendor averages and the invoices above them.

The average is an aggregate joined back to the invoices on the vendor, not a
window: a window would put a large vendor's whole history into one task,
while the aggregate is combined map-side and the join lets adaptive
execution broadcast the (one row per vendor) averages or split a skewed
vendor's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.schema import INVOICE_FIELDS
from apflow.session import stored
from apflow.sql_reference import ALL_TYPED_CTE, TYPED_CTE

VENDOR = "invoicevendorname"
TOTAL = "invoicetotal"


def vendor_average(typed: DataFrame) -> DataFrame:
    """Mean invoice total per exact vendor name; NULL vendors form no row.

    NULL totals are skipped (all NULL gives NULL), repeated rows count again,
    a NaN total makes the mean NaN.
    """
    return (
        typed.where(F.col(VENDOR).isNotNull())
        .groupBy(VENDOR)
        .agg(F.avg(TOTAL).alias("avg_total"))
    )


def above_vendor_average(typed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Whole rows whose total is strictly above their own vendor's mean.

    The mean includes the row itself; NULL vendors and totals never qualify;
    NaN compares equal to itself and above every number, so a vendor whose
    mean is NaN returns nothing.  ``carry`` names extra columns kept beside
    the 17 fields.

    The averages are stored first: when they are small, Spark then broadcasts
    them and never shuffles whole invoices by vendor.
    """
    averages = stored(vendor_average(typed), "vendor-averages")
    return typed.join(averages, VENDOR, "inner").where(is_above()).select(*INVOICE_FIELDS, *carry)


def is_above():
    """Total strictly above the vendor's mean; NULL on either side gives false.

    Written with ``coalesce`` so the optimizer infers no not-NULL filter on
    the total, which would evaluate the amount rule a second time on every row.
    """
    return F.coalesce(F.col(TOTAL) > F.col("avg_total"), F.lit(False))


def above_average_share_by_vendor(typed: DataFrame) -> DataFrame:
    """Per vendor: rows, rows above the vendor's mean, and their share."""
    averages = vendor_average(typed)
    flagged = typed.join(averages, VENDOR, "inner").select(
        VENDOR, is_above().alias("above")
    )
    return (
        flagged.groupBy(VENDOR)
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.count(F.when(F.col("above"), 1)).alias("above_count"))
        .withColumn("above_share", F.col("above_count") / F.col("invoice_count"))
    )


VENDOR_AVERAGE_SQL = TYPED_CTE + (
    "SELECT invoicevendorname, avg(invoicetotal) AS avg_total FROM typed "
    "WHERE invoicevendorname IS NOT NULL GROUP BY 1"
)

ABOVE_VENDOR_AVERAGE_SQL = TYPED_CTE + (
    "SELECT t.* FROM typed t JOIN (SELECT invoicevendorname, avg(invoicetotal) AS a FROM typed "
    "WHERE invoicevendorname IS NOT NULL GROUP BY 1) v USING (invoicevendorname) WHERE t.invoicetotal > v.a"
)

ABOVE_VENDOR_AVERAGE_ALL_EXTRACTS_SQL = ALL_TYPED_CTE + (
    "SELECT t.* FROM all_typed t JOIN (SELECT invoicevendorname, avg(invoicetotal) AS a FROM all_typed "
    "WHERE invoicevendorname IS NOT NULL GROUP BY 1) v USING (invoicevendorname) WHERE t.invoicetotal > v.a"
)

ABOVE_AVERAGE_SHARE_BY_VENDOR_SQL = TYPED_CTE + (
    "SELECT t.invoicevendorname, count(*) AS invoice_count, "
    "count(*) FILTER (WHERE t.invoicetotal > v.a) AS above_count, "
    "count(*) FILTER (WHERE t.invoicetotal > v.a) / count(*) AS above_share "
    "FROM typed t JOIN (SELECT invoicevendorname, avg(invoicetotal) AS a FROM typed "
    "WHERE invoicevendorname IS NOT NULL GROUP BY 1) v USING (invoicevendorname) GROUP BY 1"
)
