"""Receipt dates: parsing, the lag in years, and invoices received late.

Every operator here is a projection or filter over the invoices, or a
grouped count, so none needs a shuffle of whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.functions.dates import is_late, lag_days, parse_date, receipt_lag_years
from apflow.schema import INVOICE_FIELDS
from apflow.sql_reference import ALL_TYPED_CTE, TYPED_CTE, date_sql



def _invoiced():
    return F.col("invoice_date")


def _received():
    return F.col("received_date")



def with_dates(typed: DataFrame) -> DataFrame:
    """The invoices with ``invoice_date`` and ``received_date`` parsed beside the texts."""
    return typed.withColumns(
        {"invoice_date": parse_date(F.col("invoicedate")), "received_date": parse_date(F.col("invoicerecvddate"))}
    )


def normalized_dates(typed: DataFrame) -> DataFrame:
    """Invoice number, both date texts unchanged, and both parsed dates."""
    return with_dates(typed).select("invoiceno", "invoicedate", "invoice_date", "invoicerecvddate", "received_date")


def receipt_lag(typed: DataFrame) -> DataFrame:
    """Signed lag in years from invoice date to receipt; NULL if a date is missing."""
    return with_dates(typed).select(
        "invoiceno", "invoice_date", "received_date", receipt_lag_years(_received(), _invoiced()).alias("lag_years")
    )


def late_invoices(typed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Whole rows received more than one year after their invoice date."""
    return with_dates(typed).where(is_late(_received(), _invoiced())).select(*INVOICE_FIELDS, *carry)


def late_invoice_count(typed: DataFrame) -> DataFrame:
    """One row: the number of late rows, repeats counted."""
    return late_invoices(typed).agg(F.count(F.lit(1)).alias("late_count"))


def late_invoices_by_vendor(typed: DataFrame) -> DataFrame:
    """Per vendor (NULL its own group): rows, late rows and the late share."""
    return (
        with_dates(typed)
        .groupBy("invoicevendorname")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.count(F.when(is_late(_received(), _invoiced()), 1)).alias("late_count"),
        )
        .withColumn("late_share", F.col("late_count") / F.col("invoice_count"))
    )


def late_invoices_by_year(typed: DataFrame) -> DataFrame:
    """Per invoice year (NULL for unparsed dates): rows and late rows."""
    return (
        with_dates(typed)
        .groupBy(F.year(_invoiced()).alias("invoice_year"))
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.count(F.when(is_late(_received(), _invoiced()), 1)).alias("late_count"),
        )
    )


# Bands of days between invoice date and receipt, as (label, lowest day, highest day).
LAG_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("negative", None, -1),
    ("0-30", 0, 30),
    ("31-90", 31, 90),
    ("91-365", 91, 365),
    ("366-730", 366, 730),
    ("over 730", 731, None),
)


def lag_band(days):
    expr = None
    for label, low, high in LAG_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def dated_lags(typed: DataFrame) -> DataFrame:
    """``lag_days`` for rows where both dates parse."""
    d = with_dates(typed).where(_invoiced().isNotNull() & _received().isNotNull())
    return d.select(lag_days(_received(), _invoiced()).alias("lag_days"))


def receipt_lag_histogram(typed: DataFrame) -> DataFrame:
    """Rows per band of days from invoice date to receipt; empty bands are absent."""
    return dated_lags(typed).groupBy(lag_band(F.col("lag_days")).alias("band")).agg(
        F.count(F.lit(1)).alias("invoice_count")
    )


_DATES_CTE = TYPED_CTE.rstrip("\n") + (
    f", dated AS (SELECT *, {date_sql('invoicedate')} AS i, {date_sql('invoicerecvddate')} AS r FROM typed)"
    ", lagged AS (SELECT *, 12 * (year(r) - year(i)) + month(r) - month(i) AS m FROM dated)"
    ", flagged AS (SELECT *, coalesce(m > 12 OR (m = 12 AND day(r) > day(i) "
    "AND NOT (r = last_day(r) AND i = last_day(i))), false) AS late FROM lagged)\n"
)

NORMALIZED_DATES_SQL = _DATES_CTE + (
    "SELECT invoiceno, invoicedate, i AS invoice_date, invoicerecvddate, r AS received_date FROM flagged"
)

RECEIPT_LAG_SQL = _DATES_CTE + (
    "SELECT invoiceno, i AS invoice_date, r AS received_date, "
    "round(CASE WHEN day(r) = day(i) OR (r = last_day(r) AND i = last_day(i)) THEN m "
    "ELSE m + (day(r) - day(i)) / 31.0 END, 8) / 12 AS lag_years FROM flagged"
)

LATE_INVOICES_SQL = _DATES_CTE + (
    "SELECT " + ", ".join(INVOICE_FIELDS) + " FROM flagged WHERE late"
)

LATE_INVOICE_COUNT_SQL = _DATES_CTE + "SELECT count(*) AS late_count FROM flagged WHERE late"

LATE_INVOICES_BY_VENDOR_SQL = _DATES_CTE + (
    "SELECT invoicevendorname, count(*) AS invoice_count, count(*) FILTER (WHERE late) AS late_count, "
    "count(*) FILTER (WHERE late) / count(*) AS late_share FROM flagged GROUP BY 1"
)

LATE_INVOICES_BY_YEAR_SQL = _DATES_CTE + (
    "SELECT CAST(year(i) AS INTEGER) AS invoice_year, count(*) AS invoice_count, "
    "count(*) FILTER (WHERE late) AS late_count FROM flagged GROUP BY 1"
)

RECEIPT_LAG_HISTOGRAM_SQL = _DATES_CTE + (
    "SELECT CASE WHEN d < 0 THEN 'negative' WHEN d <= 30 THEN '0-30' WHEN d <= 90 THEN '31-90' "
    "WHEN d <= 365 THEN '91-365' WHEN d <= 730 THEN '366-730' ELSE 'over 730' END AS band, "
    "count(*) AS invoice_count FROM (SELECT r - i AS d FROM flagged WHERE i IS NOT NULL AND r IS NOT NULL) "
    "GROUP BY 1"
)

LATE_INVOICES_ALL_EXTRACTS_SQL = ALL_TYPED_CTE + (
    f"SELECT * EXCLUDE (i, r, m) FROM (SELECT *, 12 * (year(r) - year(i)) + month(r) - month(i) AS m FROM "
    f"(SELECT *, {date_sql('invoicedate')} AS i, {date_sql('invoicerecvddate')} AS r FROM all_typed)) "
    "WHERE m > 12 OR (m = 12 AND day(r) > day(i) AND NOT (r = last_day(r) AND i = last_day(i)))"
)
