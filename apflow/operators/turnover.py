"""Vendor turnover: status subtotals, net turnover, rankings and the vendor report.

Net turnover is the sum of signed totals (paid in full adds, rejected and
exception subtract, exact spelling only).  All sums are partial aggregates
combined map-side; rankings use Spark's top-k (``orderBy().limit()``), which
keeps only k rows per task instead of sorting everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apflow.functions.dates import parse_date
from apflow.functions.status import NEGATIVE_STATUSES, PAID_STATUS, net_contribution
from apflow.sql_reference import TYPED_CTE, date_sql

VENDOR = "invoicevendorname"
STATUS = "invoicestatusdesc"
TOTAL = "invoicetotal"
DEFAULT_TOP_K = 5
DEFAULT_REPORT_LIMIT = 1000


def money(c: Column) -> Column:
    """Round a summed amount half away from zero to cents."""
    return F.round(c, 2)


def contribution() -> Column:
    return net_contribution(F.col(STATUS), F.col(TOTAL))


def vendor_status_totals(typed: DataFrame) -> DataFrame:
    """Sum of totals per exact (vendor, status); NULLs form their own groups."""
    return typed.groupBy(VENDOR, STATUS).agg(money(F.sum(TOTAL)).alias("status_total"))


def net_turnover_by(typed: DataFrame, *keys: Column | str) -> DataFrame:
    """Net turnover per key; groups without any signed contribution are absent."""
    return (
        typed.groupBy(*keys)
        .agg(F.sum(contribution()).alias("net_turnover"))
        .where(F.col("net_turnover").isNotNull())
        .withColumn("net_turnover", money(F.col("net_turnover")))
    )


def vendor_net_turnover(typed: DataFrame) -> DataFrame:
    """Net turnover per non-NULL vendor."""
    return net_turnover_by(typed.where(F.col(VENDOR).isNotNull()), VENDOR)


def top_vendors(typed: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k vendors with the highest net turnover, NaN first, ties by name."""
    order = [F.col("net_turnover").desc(), F.col(VENDOR).asc()]
    top = vendor_net_turnover(typed).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), VENDOR, "net_turnover")


def largest_status_per_vendor(typed: DataFrame) -> DataFrame:
    """Each non-NULL vendor's largest status subtotal (NaN highest, NULL lowest).

    The window runs over the subtotals, one row per (vendor, status), so a
    vendor's partition holds at most its distinct status texts.
    """
    totals = vendor_status_totals(typed).where(F.col(VENDOR).isNotNull())
    w = Window.partitionBy(VENDOR).orderBy(F.col("status_total").desc_nulls_last(), F.col(STATUS).asc_nulls_last())
    return totals.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def vendor_report(typed: DataFrame, limit: int = DEFAULT_REPORT_LIMIT) -> DataFrame:
    """The printed vendor report: largest subtotal per vendor, ranked, first ``limit``."""
    order = [F.col("status_total").desc_nulls_last(), F.col(VENDOR).asc()]
    top = largest_status_per_vendor(typed).orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), VENDOR, STATUS, "status_total")


def report_lines(report: DataFrame) -> DataFrame:
    """The report rows as printed lines ``[vendor,status,subtotal]`` with their position."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    return report.select(
        "position",
        F.concat(F.lit("["), text(VENDOR), F.lit(","), text(STATUS), F.lit(","), text("status_total"), F.lit("]")).alias(
            "line"
        ),
    )


def vendor_turnover_readings(typed: DataFrame) -> DataFrame:
    """Both readings per vendor: largest status subtotal and net turnover."""
    chosen = largest_status_per_vendor(typed)
    return chosen.join(vendor_net_turnover(typed), VENDOR, "left").select(VENDOR, STATUS, "status_total", "net_turnover")


def monthly_vendor_turnover(typed: DataFrame) -> DataFrame:
    """Net turnover per vendor and invoice month (NULL month for unparsed dates)."""
    month = F.trunc(parse_date(F.col("invoicedate")), "month").alias("invoice_month")
    return net_turnover_by(typed.where(F.col(VENDOR).isNotNull()), F.col(VENDOR), month)


def vendor_status_pivot(typed: DataFrame) -> DataFrame:
    """Per vendor: paid, rejected, exception and all other totals side by side."""
    status = F.col(STATUS)
    other = status.isNull() | ~status.isin(PAID_STATUS, *NEGATIVE_STATUSES)
    return typed.groupBy(VENDOR).agg(
        money(F.sum(F.when(status == PAID_STATUS, F.col(TOTAL)))).alias("paid_total"),
        money(F.sum(F.when(status == "Rejected", F.col(TOTAL)))).alias("rejected_total"),
        money(F.sum(F.when(status == "Exception", F.col(TOTAL)))).alias("exception_total"),
        money(F.sum(F.when(other, F.col(TOTAL)))).alias("other_total"),
    )


def turnover_by_paying_org(typed: DataFrame) -> DataFrame:
    """Net turnover per paying organisation (NULL its own group), any vendor."""
    return net_turnover_by(typed, "payingorg")


def turnover_subtotals(typed: DataFrame) -> DataFrame:
    """Net turnover by paying organisation, vendor and invoice month, and for every combination of fewer of them.

    ``summed_over`` names the fields that a row adds up over, so that a NULL
    in one of the others is a missing value.  Groups without any signed
    contribution are absent.  Rows are added up to the finest groups first;
    only those are repeated for the eight combinations.
    """
    fields = ["payingorg", VENDOR, "invoice_month"]
    month = F.trunc(parse_date(F.col("invoicedate")), "month").alias("invoice_month")
    finest = typed.groupBy("payingorg", VENDOR, month).agg(F.sum(contribution()).alias("part"))
    sums = finest.where("part is not null").cube(*fields).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 1, c) for c in fields]).alias("summed_over"),
        money(F.sum("part")).alias("net_turnover"),
    )
    return sums.select("summed_over", *fields, "net_turnover")


_SIGNED = (
    "CASE WHEN invoicestatusdesc = 'Paid-in-Full' THEN invoicetotal "
    "WHEN invoicestatusdesc IN ('Rejected', 'Exception') THEN -invoicetotal END"
)

VENDOR_STATUS_TOTALS_SQL = TYPED_CTE + (
    "SELECT invoicevendorname, invoicestatusdesc, round(sum(invoicetotal), 2) AS status_total FROM typed GROUP BY 1, 2"
)

VENDOR_NET_TURNOVER_SQL = TYPED_CTE + (
    f"SELECT invoicevendorname, round(sum({_SIGNED}), 2) AS net_turnover FROM typed "
    "WHERE invoicevendorname IS NOT NULL GROUP BY 1 HAVING sum(" + _SIGNED + ") IS NOT NULL"
)

TOP_VENDORS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY net_turnover DESC, invoicevendorname) AS INTEGER) AS rank, * "
    f"FROM ({VENDOR_NET_TURNOVER_SQL}) ORDER BY net_turnover DESC, invoicevendorname LIMIT 5"
)

_CHOSEN_SQL = (
    f"SELECT * FROM ({VENDOR_STATUS_TOTALS_SQL}) WHERE invoicevendorname IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY invoicevendorname "
    "ORDER BY status_total DESC NULLS LAST, invoicestatusdesc NULLS LAST) = 1"
)

VENDOR_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY status_total DESC NULLS LAST, invoicevendorname) AS INTEGER) "
    f"AS position, * FROM ({_CHOSEN_SQL}) ORDER BY status_total DESC NULLS LAST, invoicevendorname LIMIT 1000"
)

VENDOR_TURNOVER_READINGS_SQL = (
    f"SELECT c.invoicevendorname, c.invoicestatusdesc, c.status_total, n.net_turnover FROM ({_CHOSEN_SQL}) c "
    f"LEFT JOIN ({VENDOR_NET_TURNOVER_SQL}) n USING (invoicevendorname)"
)

MONTHLY_VENDOR_TURNOVER_SQL = TYPED_CTE + (
    f"SELECT invoicevendorname, CAST(date_trunc('month', {date_sql('invoicedate')}) AS DATE) AS invoice_month, "
    f"round(sum({_SIGNED}), 2) AS net_turnover FROM typed WHERE invoicevendorname IS NOT NULL "
    f"GROUP BY 1, 2 HAVING sum({_SIGNED}) IS NOT NULL"
)

VENDOR_STATUS_PIVOT_SQL = TYPED_CTE + (
    "SELECT invoicevendorname, "
    "round(sum(invoicetotal) FILTER (WHERE invoicestatusdesc = 'Paid-in-Full'), 2) AS paid_total, "
    "round(sum(invoicetotal) FILTER (WHERE invoicestatusdesc = 'Rejected'), 2) AS rejected_total, "
    "round(sum(invoicetotal) FILTER (WHERE invoicestatusdesc = 'Exception'), 2) AS exception_total, "
    "round(sum(invoicetotal) FILTER (WHERE invoicestatusdesc IS NULL OR invoicestatusdesc NOT IN "
    "('Paid-in-Full', 'Rejected', 'Exception')), 2) AS other_total FROM typed GROUP BY 1"
)

TURNOVER_BY_PAYING_ORG_SQL = TYPED_CTE + (
    f"SELECT payingorg, round(sum({_SIGNED}), 2) AS net_turnover FROM typed GROUP BY 1 "
    f"HAVING sum({_SIGNED}) IS NOT NULL"
)

TURNOVER_SUBTOTALS_SQL = TYPED_CTE + (
    "SELECT concat_ws(',', CASE WHEN grouping(payingorg) = 1 THEN 'payingorg' END, "
    "CASE WHEN grouping(invoicevendorname) = 1 THEN 'invoicevendorname' END, "
    "CASE WHEN grouping(invoice_month) = 1 THEN 'invoice_month' END) AS summed_over, "
    "payingorg, invoicevendorname, invoice_month, round(sum(signed), 2) AS net_turnover FROM ("
    f"SELECT *, CAST(date_trunc('month', {date_sql('invoicedate')}) AS DATE) AS invoice_month, {_SIGNED} AS signed FROM typed) "
    "GROUP BY CUBE (payingorg, invoicevendorname, invoice_month) HAVING sum(signed) IS NOT NULL"
)
