"""Invoices connected through shared purchase orders or shared invoice numbers.

The graph has one node per distinct invoice number and per distinct
purchase-order text, and an edge for every row holding both.  Most invoices have
one order and connect nothing.  So only orders that share an invoice go through the
search for components, and every invoice then follows one of its orders.

A placeholder order such as ``N/A`` may link a third of all invoices.  Both sides of the
joins on orders and groups are stored or checkpointed, so that Spark can split such a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.operators.components import connected_components
from apflow.session import stored

INVOICE = "invoiceno"
ORDER = "pono"


def invoice_link_components(raw: DataFrame, invoice_col: str = "InvoiceNo", order_col: str = "PONo") -> DataFrame:
    """Per distinct invoice number: its component (smallest invoice number in it) and size."""
    rows = raw.where(F.col(invoice_col).isNotNull()).select(F.col(invoice_col).alias(INVOICE), F.col(order_col).alias(ORDER))
    invoices = stored(rows.groupBy(INVOICE).agg(F.min(ORDER).alias("least"), F.max(ORDER).alias("most")), "invoice-orders")
    shared = rows.join(invoices.where("least < most"), INVOICE).where(F.col(ORDER) > F.col("least"))
    orders = connected_components(shared, "least", ORDER)
    # An invoice without an order forms a group of its own; the letter keeps its number apart from equal order texts.
    group = F.coalesce(F.concat(F.lit("p"), F.coalesce("component", "least")), F.concat(F.lit("i"), INVOICE))
    labels = stored(invoices.join(orders, F.col("least") == F.col("node"), "left").select(INVOICE, group.alias("group")), "invoice-groups")
    sizes = labels.groupBy("group").agg(F.min(INVOICE).alias("component"), F.count(F.lit(1)).alias("component_invoices"))
    return labels.join(stored(sizes, "group-sizes"), "group").select(INVOICE, "component", "component_invoices")
