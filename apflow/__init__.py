"""Accounts-payable invoice analytics on Spark.

The package turns raw invoice extracts (every field as text) into a typed
invoice dataset and runs the analyses an accounts-payable team needs on it:
invoices above their vendor's average, invoices received more than a year
late, vendor turnover reports, keyed upserts, data-quality reports and
streaming ingestion of landed invoice files.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own column
expressions, joins and aggregations, so Catalyst plans it and the work runs
on the executors.
"""

from apflow.schema import INVOICE_FIELDS, INVOICE_SCHEMA

__all__ = ["INVOICE_FIELDS", "INVOICE_SCHEMA"]
