"""Payables control: what is still owed, what was paid against the register, and what was billed twice."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.functions.dates import parse_date
from apflow.operators.averages import TOTAL, VENDOR
from apflow.operators.names import cluster_key
from apflow.operators.turnover import money
from apflow.schema import INVOICE_FIELDS, KEY_FIELD
from apflow.sources.extracts import PRIMARY_SOURCE, SOURCE_COLUMN
from apflow.sql_reference import TYPED_CTE, date_sql

STATUS = "invoicestatusdesc"
PAID = "paidamt"
OPEN_STATUSES = ("Pending", "Approved", "On Hold")
VOID_STATUSES = ("Rejected", "Exception", "Cancelled")


def payables_aging(typed: DataFrame, as_of: datetime.date) -> DataFrame:
    """What is owed to each vendor, by days from the invoice date to ``as_of``.

    An open invoice owes its total minus what was paid, and credit notes lower
    the balance.  Exact repeats of a row count once; rows without a total are
    left out.  Invoices dated after ``as_of`` fall in the youngest band.
    """
    open_rows = typed.where(F.col(STATUS).isin(*OPEN_STATUSES) & F.col(TOTAL).isNotNull()).distinct()
    owed = open_rows.select(
        VENDOR,
        (F.col(TOTAL) - F.coalesce(PAID, F.lit(0.0))).alias("owed"),
        F.datediff(F.lit(as_of), parse_date(F.col("invoicedate"))).alias("age"),
    )
    age = F.col("age")
    bands = {
        "owed_to_30": age <= 30,
        "owed_31_60": age.between(31, 60),
        "owed_61_90": age.between(61, 90),
        "owed_over_90": age > 90,
        "owed_undated": age.isNull(),
        "owed_total": F.lit(True),
    }
    return owed.groupBy(VENDOR).agg(
        *[money(F.coalesce(F.sum(F.when(held, F.col("owed"))), F.lit(0.0))).alias(name) for name, held in bands.items()]
    )


def registered_keys(register: DataFrame) -> DataFrame:
    """Each registered vendor key as ``_key``, and in ``_hold`` whether any row of it is on hold."""
    return (
        register.select(cluster_key(F.col("vendor_name")).alias("_key"), F.coalesce("on_hold", F.lit(False)).alias("_hold"))
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max("_hold").alias("_hold"))
    )


def vendor_payment_control(typed: DataFrame, register: DataFrame) -> DataFrame:
    """Vendor names that were paid although the register lacks the vendor or has it on hold.

    Names match the register by the vendor-name cluster key.  Payments are
    summed per name before the join, and the register is reduced to one row per
    key, so no payment counts twice.
    """
    paid = (
        typed.where((F.col(STATUS) == "Paid-in-Full") & F.col(VENDOR).isNotNull())
        .groupBy(VENDOR)
        .agg(F.count(F.lit(1)).alias("paid_invoices"), money(F.sum(PAID)).alias("paid_total"))
        .withColumn("_key", cluster_key(F.col(VENDOR)))
    )
    registered = registered_keys(register)
    finding = F.when(F.col("_hold").isNull(), "unregistered").when(F.col("_hold"), "on_hold")
    return (
        paid.join(registered, "_key", "left")
        .select(VENDOR, finding.alias("finding"), "paid_invoices", "paid_total")
        .where(F.col("finding").isNotNull())
    )


def double_billed_invoices(rows: DataFrame) -> DataFrame:
    """Invoices that share vendor, date and total with another invoice number.

    ``rows`` are typed invoices with ``source_system``.  Vendors match by the
    cluster key of their names; void invoices and totals that are not positive
    and finite are left out.  Repeats are dropped before groups form.
    """
    group = ("_key", "invoice_date", TOTAL)
    billed = (
        rows.where(F.col(KEY_FIELD).isNotNull() & F.col(VENDOR).isNotNull())
        .where((F.col(TOTAL) > 0) & (F.col(TOTAL) < float("inf")))
        .where(~F.coalesce(F.col(STATUS).isin(*VOID_STATUSES), F.lit(False)))
        .select(SOURCE_COLUMN, KEY_FIELD, VENDOR, parse_date(F.col("invoicedate")).alias("invoice_date"), TOTAL)
        .where(F.col("invoice_date").isNotNull())
        .distinct()
        .withColumn("_key", cluster_key(F.col(VENDOR)))
        .where(F.col("_key").isNotNull())
    )
    groups = (
        billed.groupBy(*group)
        .agg(F.min(KEY_FIELD).alias("first_invoiceno"), F.countDistinct(KEY_FIELD).alias("invoice_numbers"))
        .where(F.col("invoice_numbers") > 1)
    )
    return billed.join(groups, list(group)).select(
        SOURCE_COLUMN, KEY_FIELD, VENDOR, "invoice_date", TOTAL, "first_invoiceno", "invoice_numbers"
    )


def payment_proposal(typed: DataFrame, register: DataFrame, double_billed: DataFrame) -> DataFrame:
    """Every approved invoice with what is ``owed`` and a ``decision``: ``pay``, or why it must wait.

    The first reason counts: ``no_amount``, ``vendor`` (not registered, or on
    hold), ``repeated`` (another approved or paid row of that vendor has the same
    invoice number) and ``double_billed`` (billed under another number too, as found by
    ``double_billed_invoices``).  Rows equal in all fields count once.  ``_key`` is the vendor's cluster key.
    """
    rows = typed.select(*INVOICE_FIELDS).where(F.col(STATUS).isin("Approved", "Paid-in-Full")).distinct()
    rows = rows.withColumn("_key", cluster_key(F.col(VENDOR)))
    repeated = (
        rows.where(F.col(KEY_FIELD).isNotNull() & F.col("_key").isNotNull())
        .groupBy(KEY_FIELD, "_key")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where("_rows > 1")
    )
    billed_twice = double_billed.where(F.col(SOURCE_COLUMN) == PRIMARY_SOURCE).select(
        KEY_FIELD, VENDOR, "invoice_date", TOTAL, F.lit(True).alias("_twice")
    )
    owed = F.col("owed")
    reason = (
        F.when(owed.isNull() | F.isnan(owed) | (F.abs(owed) == float("inf")), "no_amount")
        .when(F.coalesce("_hold", F.lit(True)), "vendor")
        .when(F.col("_rows").isNotNull(), "repeated")
        .when(F.col("_twice").isNotNull(), "double_billed")
        .otherwise("pay")
    )
    return (
        rows.where(F.col(STATUS) == "Approved")
        .withColumns({"owed": money(F.col(TOTAL) - F.coalesce(PAID, F.lit(0.0))), "invoice_date": parse_date(F.col("invoicedate"))})
        .join(registered_keys(register), "_key", "left")
        .join(repeated, [KEY_FIELD, "_key"], "left")
        .join(billed_twice, [KEY_FIELD, VENDOR, "invoice_date", TOTAL], "left")
        .select(*INVOICE_FIELDS, "owed", reason.alias("decision"), "_key")
    )


def vendor_payments(proposal: DataFrame) -> DataFrame:
    """One payment for each vendor whose payable invoices and credit notes sum to more than 0."""
    payable = proposal.where(F.col("decision") == "pay").groupBy(F.col("_key").alias("vendor"))
    return payable.agg(F.count(F.lit(1)).alias("invoices"), money(F.sum("owed")).alias("amount")).where("amount > 0")


def month_end_liabilities(versions: DataFrame, month_ends: Sequence[datetime.date]) -> DataFrame:
    """Open invoices and what they owe, by month end and liability account, from ``invoice_history``.

    A version counts if it was in force just before the midnight (UTC) after the month end, so later
    files change nothing.  Only open versions are repeated, once for each month end that they span.
    """
    owed = F.col(TOTAL) - F.coalesce(PAID, F.lit(0.0))
    ends = []
    for day in month_ends:
        midnight = datetime.datetime.combine(day + datetime.timedelta(days=1), datetime.time(), datetime.timezone.utc)
        ends.append(F.struct(F.lit(day).alias("month_end"), F.lit(midnight).alias("midnight")))
    spanned = F.filter(
        F.array(*ends),
        lambda end: F.coalesce(F.col("valid_from") < end["midnight"], F.lit(True))
        & F.coalesce(F.col("valid_to") >= end["midnight"], F.lit(True)),
    )
    account = "fullapliabilityglacct"
    is_open = F.col(STATUS).isin(*OPEN_STATUSES) & F.col(TOTAL).isNotNull()
    held = versions.where(is_open).select(account, owed.alias("owed"), F.explode(spanned).alias("end"))
    return held.groupBy(F.col("end.month_end").alias("month_end"), account).agg(
        F.count(F.lit(1)).alias("open_invoices"), money(F.sum("owed")).alias("liability")
    )


_BAND = "round(coalesce(sum(owed) FILTER (WHERE {}), 0), 2) AS {}"

#: Aging as of 1 July 2024.
PAYABLES_AGING_SQL = TYPED_CTE + (
    "SELECT invoicevendorname, "
    + ", ".join(
        _BAND.format(held, name)
        for held, name in (
            ("age <= 30", "owed_to_30"),
            ("age BETWEEN 31 AND 60", "owed_31_60"),
            ("age BETWEEN 61 AND 90", "owed_61_90"),
            ("age > 90", "owed_over_90"),
            ("age IS NULL", "owed_undated"),
            ("true", "owed_total"),
        )
    )
    + " FROM (SELECT invoicevendorname, invoicetotal - coalesce(paidamt, 0) AS owed, "
    f"DATE '2024-07-01' - {date_sql('invoicedate')} AS age FROM (SELECT DISTINCT * FROM typed) "
    "WHERE invoicestatusdesc IN ('Pending', 'Approved', 'On Hold') AND invoicetotal IS NOT NULL) GROUP BY 1"
)
