"""The invoice record and how extract columns bind to it.

An invoice has 17 fields.  Extracts name them in any case and order and may
carry extra columns; a field is bound to the one column whose name equals it
ignoring case.  Binding happens on the column list alone, so a missing or
ambiguous field fails while the plan is built, before any data is read or
written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The 17 invoice fields in declaration order.
INVOICE_FIELDS: tuple[str, ...] = (
    "invoiceno",
    "pono",
    "invoicevendorname",
    "invoicedate",
    "invoicerecvddate",
    "payingorg",
    "invoicestatusdesc",
    "approveddate",
    "invoicetotal",
    "paidamt",
    "invoicematchstatusdesc",
    "createdate",
    "org",
    "distributionprofile",
    "projectdesc",
    "projectcode",
    "fullapliabilityglacct",
)

# Header names as the accounts-payable export spells them, in field order.
EXTRACT_HEADERS: tuple[str, ...] = (
    "InvoiceNo",
    "PONo",
    "InvoiceVendorName",
    "InvoiceDate",
    "InvoiceRecvdDate",
    "PayingOrg",
    "InvoiceStatusDesc",
    "ApprovedDate",
    "InvoiceTotal",
    "PaidAmt",
    "InvoiceMatchStatusDesc",
    "CreateDate",
    "Org",
    "DistributionProfile",
    "ProjectDesc",
    "ProjectCode",
    "FullAPLiabilityGLAcct",
)

AMOUNT_FIELDS: tuple[str, ...] = ("invoicetotal", "paidamt")
DATE_TEXT_FIELDS: tuple[str, ...] = ("invoicedate", "invoicerecvddate", "approveddate")
KEY_FIELD = "invoiceno"

INVOICE_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in AMOUNT_FIELDS else StringType(), True)
        for name in INVOICE_FIELDS
    ]
)

# Every field as text, the shape a CSV scan with a header hands over.
RAW_INVOICE_SCHEMA = StructType([StructField(h, StringType(), True) for h in EXTRACT_HEADERS])


class SchemaBindingError(ValueError):
    """An extract lacks a field, or two of its columns match one field."""


def quoted(name: str) -> Column:
    """Column reference that is safe for any column name."""
    return F.col("`" + name.replace("`", "``") + "`")


def match_columns(columns: Iterable[str], fields: Sequence[str] = INVOICE_FIELDS) -> dict[str, list[str]]:
    """Map each field to the columns whose names equal it ignoring case."""
    by_lower: dict[str, list[str]] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), []).append(c)
    return {f: by_lower.get(f.lower(), []) for f in fields}


def bind_columns(columns: Iterable[str], fields: Sequence[str] = INVOICE_FIELDS) -> dict[str, str]:
    """Return field -> source column, or raise if a field is missing or ambiguous."""
    matches = match_columns(list(columns), fields)
    missing = [f for f, cs in matches.items() if not cs]
    ambiguous = {f: cs for f, cs in matches.items() if len(cs) > 1}
    if missing or ambiguous:
        parts = []
        if missing:
            parts.append("missing fields: " + ", ".join(missing))
        if ambiguous:
            parts.append(
                "ambiguous fields: "
                + "; ".join(f"{f} <- {', '.join(cs)}" for f, cs in ambiguous.items())
            )
        raise SchemaBindingError("cannot bind extract columns to invoice fields (" + "; ".join(parts) + ")")
    return {f: cs[0] for f, cs in matches.items()}


def bind_raw(df: DataFrame, fields: Sequence[str] = INVOICE_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Select the fields by name ignoring case, renamed to lower case, as text.

    ``keep`` names extra columns to carry through unchanged after the fields.
    """
    binding = bind_columns(df.columns, fields)
    return df.select(
        *[quoted(binding[f]).alias(f) for f in fields],
        *[quoted(k) for k in keep],
    )
