"""Table-level queries: each reads the stored tables under ``base_dir`` and returns a DataFrame.

``base_dir`` holds one Parquet table per name (``ap_invoices.parquet``,
``legacy_invoice_extract.parquet``, ``invoice_store.parquet``, ...).  Queries
that store datasets write them under a fresh folder in the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apflow.functions.records import is_random_uuid, message_key, record_text
from apflow.operators import accruals, approx, averages, history, keyed, landing, lateness, links, lookalikes, medians, names
from apflow.operators import payables, quality, risk, summaries, turnover
from apflow.plans import jobs
from apflow.schema import EXTRACT_HEADERS, INVOICE_FIELDS
from apflow.session import new_run_dir, stored
from apflow.sources.csv_files import READ_OPTIONS, read_invoice_folder, read_round_trip_csv, write_invoice_csv
from apflow.sources.extracts import SOURCE_COLUMN, all_extracts, conform_legacy, read_invoice_csv, read_table
from apflow.sources.extracts import typed_invoices as type_extract
from apflow.sources.sinks import DatasetSink, SnapshotTable
from apflow.streaming.deliveries import take_first_deliveries

PRIMARY = "ap_invoices"
LEGACY = "legacy_invoice_extract"
STORE = "invoice_store"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRIMARY)


def _typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_extract(_raw(spark, base_dir))


def _legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_legacy(read_table(spark, base_dir, LEGACY))


def _both(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_extracts(_raw(spark, base_dir), read_table(spark, base_dir, LEGACY))


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _raw(spark, base_dir).select(*EXTRACT_HEADERS)


def _taken(spark: SparkSession, base_dir: str, name: str = "invoice_deliveries") -> DataFrame:
    """The typed lines of each landed file's first delivery."""
    return take_first_deliveries(read_table(spark, base_dir, name))


# Loading and conforming


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The primary extract written as CSV files and scanned: 17 text columns."""
    path = f"{new_run_dir(spark, 'csv')}/invoices_csv"
    write_invoice_csv(_texts(spark, base_dir), path)
    return read_invoice_csv(spark, path, READ_OPTIONS)


def typed_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _typed(spark, base_dir)


def conform_legacy_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return _legacy(spark, base_dir)


def ingest_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = jobs.RunOutputs(new_run_dir(spark, "ingest"))
    return jobs.ingest_invoices(spark, _raw(spark, base_dir), outputs.invoices)


def ingest_all_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    sink = DatasetSink(f"{new_run_dir(spark, 'ingest-all')}/all_invoices.parquet")
    sink.write(_both(spark, base_dir))
    return sink.read(spark)


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'csv')}/invoices_csv"
    write_invoice_csv(_texts(spark, base_dir), path)
    return read_round_trip_csv(spark, path)


def ingest_csv_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both extracts as one folder of CSV files with different headers, loaded into one typed dataset."""
    root = new_run_dir(spark, "csv-folder")
    write_invoice_csv(_texts(spark, base_dir), f"{root}/landed/ap")
    write_invoice_csv(read_table(spark, base_dir, LEGACY), f"{root}/landed/legacy")
    sink = DatasetSink(f"{root}/invoices.parquet")
    sink.write(read_invoice_folder(spark, f"{root}/landed"))
    return sink.read(spark)


def extract_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = quality.schema_binding_rows(PRIMARY, _raw(spark, base_dir).columns) + quality.schema_binding_rows(
        LEGACY, read_table(spark, base_dir, LEGACY).columns
    )
    return spark.createDataFrame(rows, "extract string, field string, source_column string")


# Vendor averages


def vendor_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return averages.vendor_average(_typed(spark, base_dir))


def above_vendor_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return averages.above_vendor_average(_typed(spark, base_dir))


def above_vendor_average_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same rows through SQL views and a correlated subquery, as the job's SQL users write it.

    The subquery looks up stored averages.  If it aggregated the invoices itself, Spark could not
    split the rows of a large vendor in the join.
    """
    view, means = "typed_invoices", "vendor_averages"
    _typed(spark, base_dir).createOrReplaceTempView(view)
    average = spark.sql(f"SELECT invoicevendorname, avg(invoicetotal) AS avg_total FROM {view} GROUP BY invoicevendorname")
    stored(average, "vendor-averages").createOrReplaceTempView(means)
    return spark.sql(
        f"SELECT * FROM {view} i WHERE EXISTS "
        f"(SELECT 1 FROM {means} v WHERE v.invoicevendorname = i.invoicevendorname AND i.invoicetotal > v.avg_total)"
    )


def above_vendor_average_all_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return averages.above_vendor_average(_both(spark, base_dir), carry=("source_system",))


def above_average_share_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    return averages.above_average_share_by_vendor(_typed(spark, base_dir))


# Dates and lateness


def normalized_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.normalized_dates(_typed(spark, base_dir))


def receipt_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.receipt_lag(_typed(spark, base_dir))


def late_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_invoices(_typed(spark, base_dir))


def late_invoice_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_invoice_count(_typed(spark, base_dir))


def late_invoices_all_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_invoices(_both(spark, base_dir), carry=("source_system",))


def late_invoices_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_invoices_by_vendor(_typed(spark, base_dir))


def late_invoices_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_invoices_by_year(_typed(spark, base_dir))


def receipt_lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.receipt_lag_histogram(_typed(spark, base_dir))


def approx_receipt_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_receipt_lag_quantiles(_typed(spark, base_dir))


# Turnover


def vendor_status_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover.vendor_status_totals(_typed(spark, base_dir))


def vendor_net_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover.vendor_net_turnover(_typed(spark, base_dir))


def top_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover.top_vendors(_typed(spark, base_dir))


def vendor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover.vendor_report(_typed(spark, base_dir))


def vendor_turnover_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover.vendor_turnover_readings(_typed(spark, base_dir))


def monthly_vendor_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover.monthly_vendor_turnover(_typed(spark, base_dir))


def vendor_status_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover.vendor_status_pivot(_typed(spark, base_dir))


def turnover_by_paying_org(spark: SparkSession, base_dir: str) -> DataFrame:
    return turnover.turnover_by_paying_org(_typed(spark, base_dir))


def turnover_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net turnover by paying organisation, vendor and month, with every subtotal."""
    return turnover.turnover_subtotals(_typed(spark, base_dir))


# Publishing and the keyed table


def invoice_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages for the above-average (batch 1) and late (batch 2) rows."""
    published = keyed.published_rows(_typed(spark, base_dir))
    return published.select(
        F.col(keyed.BATCH).cast("int").alias("batch"),
        record_text().alias("value"),
        is_random_uuid(message_key()).alias("key_is_uuid"),
    )


def keyed_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed table after upserting above-average, then late rows into an empty table.

    Upserting into an empty table keeps, per key, the row the upsert order
    picks, so the table is one aggregation over the published rows.
    """
    return keyed.keyed_invoices(_typed(spark, base_dir))


def keyed_store_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the published rows into a copy of the stored keyed table and read it back."""
    table = SnapshotTable(f"{new_run_dir(spark, 'store')}/keyed_invoices")
    table.replace(spark, read_table(spark, base_dir, STORE).select(*INVOICE_FIELDS))
    table.upsert(spark, keyed.keyed_invoices(_typed(spark, base_dir)))
    table.compact(spark)
    return table.read(spark)


def keyed_store_merge_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed table after merging what the primary extract, then what the landed files publish."""
    table = SnapshotTable(f"{new_run_dir(spark, 'store')}/keyed_invoices")
    table.replace(spark, read_table(spark, base_dir, STORE).select(*INVOICE_FIELDS))
    for extract in (_typed(spark, base_dir), _taken(spark, base_dir).select(*INVOICE_FIELDS)):
        table.upsert(spark, keyed.keyed_invoices(extract))
        table.compact(spark)
    return table.read(spark)


def keyed_store_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a copy of the stored keyed table needed to equal the table that a run into an empty one gives."""
    table = SnapshotTable(f"{new_run_dir(spark, 'store')}/keyed_invoices")
    table.replace(spark, read_table(spark, base_dir, STORE).select(*INVOICE_FIELDS))
    return jobs.repair_keyed_table(spark, table, keyed.keyed_invoices(_typed(spark, base_dir)))


def incremental_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the landed files add to the published invoices of the primary extract."""
    outputs = jobs.RunOutputs(new_run_dir(spark, "incremental"))
    previous = jobs.ingest_invoices(spark, _raw(spark, base_dir), outputs.invoices)
    landed = _taken(spark, base_dir).select(*INVOICE_FIELDS)
    return jobs.incremental_run(spark, previous, landed, outputs, "incremental")


def invoice_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each invoice, from the keyed table and all landed files."""
    store = read_table(spark, base_dir, STORE).select(*INVOICE_FIELDS)
    return history.invoice_history(store, _taken(spark, base_dir))


def branch_invoices_as_held(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invoice that a branch billed, beside the version head office held at that time."""
    return history.invoices_as_held(_taken(spark, base_dir, "branch_deliveries"), invoice_history(spark, base_dir))


def stale_store_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    store = read_table(spark, base_dir, STORE).select(*INVOICE_FIELDS)
    return keyed.stale_keys(store, _typed(spark, base_dir), _legacy(spark, base_dir))


def dedup_invoices_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed.dedup_invoices_by_key(_typed(spark, base_dir))


def above_average_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = jobs.RunOutputs(new_run_dir(spark, "above-publish"))
    return jobs.above_average_publish(
        spark, _typed(spark, base_dir), outputs.above_average, outputs.topic, outputs.keyed, "above-average"
    )


def late_invoices_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = jobs.RunOutputs(new_run_dir(spark, "late-publish"))
    jobs.ingest_invoices(spark, _raw(spark, base_dir), outputs.invoices)
    return jobs.late_invoices_publish(spark, outputs.invoices, outputs.late, outputs.topic, outputs.keyed, "late")


def vendor_turnover_report(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = jobs.RunOutputs(new_run_dir(spark, "vendor-report"))
    stored = jobs.ingest_invoices(spark, _raw(spark, base_dir), outputs.invoices)
    report, _top = jobs.vendor_turnover_report(spark, stored, outputs.vendor_report, outputs.top_vendors)
    return report


def full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = jobs.RunOutputs(new_run_dir(spark, "full-run"))
    return jobs.full_run(spark, _raw(spark, base_dir), outputs)


# Data quality


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(_texts(spark, base_dir))


def duplicate_invoice_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_invoice_keys(_typed(spark, base_dir))


def vendor_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.vendor_name_variants(_raw(spark, base_dir))


def status_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.status_variants(_raw(spark, base_dir))


def amount_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.amount_parse_failures(_raw(spark, base_dir))


def date_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_parse_failures(_raw(spark, base_dir))


def invoice_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invoice_quality_report(_texts(spark, base_dir))


def quarantine_invalid_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store valid rows and quarantined rows (with reason) as two datasets; return both."""
    root = new_run_dir(spark, "quarantine")
    flagged = quality.with_quarantine_reason(_raw(spark, base_dir))
    clean = DatasetSink(f"{root}/clean_invoices.parquet")
    held = DatasetSink(f"{root}/quarantined_invoices.parquet")
    clean.write(flagged.where(F.col("reason").isNull()).drop("reason"))
    held.write(flagged.where(F.col("reason").isNotNull()))
    return clean.read(spark).withColumn("reason", F.lit(None).cast("string")).unionByName(held.read(spark))


def cross_extract_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_conflicts(_typed(spark, base_dir), _legacy(spark, base_dir))


# Payables control


def payables_aging(spark: SparkSession, base_dir: str, as_of: datetime.date = datetime.date(2024, 7, 1)) -> DataFrame:
    return payables.payables_aging(_typed(spark, base_dir), as_of)


def vendor_payment_control(spark: SparkSession, base_dir: str) -> DataFrame:
    return payables.vendor_payment_control(_typed(spark, base_dir), read_table(spark, base_dir, "vendor_register"))


def payment_proposal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every approved invoice and whether to pay it now; stores the payments by vendor and the invoices that wait."""
    root = new_run_dir(spark, "payment-proposal")
    decided = DatasetSink(f"{root}/decided.parquet")
    register = read_table(spark, base_dir, "vendor_register")
    decided.write(payables.payment_proposal(_typed(spark, base_dir), register, double_billed_invoices(spark, base_dir)))
    proposal = decided.read(spark)
    DatasetSink(f"{root}/payments.parquet").write(payables.vendor_payments(proposal))
    DatasetSink(f"{root}/waiting.parquet").write(proposal.where(F.col("decision") != "pay").drop("_key"))
    return proposal.drop("_key")


def month_end_liabilities(
    spark: SparkSession, base_dir: str, months: Sequence[datetime.date] = tuple(datetime.date(2024, m, 1) for m in range(7, 13))
) -> DataFrame:
    """What was owed on each liability account at the end of every month, as known then."""
    ends = [(month.replace(day=28) + datetime.timedelta(days=4)).replace(day=1) - datetime.timedelta(days=1) for month in months]
    return payables.month_end_liabilities(invoice_history(spark, base_dir), ends)


def double_billed_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices billed twice, over both extracts and the branch files."""
    branch = _taken(spark, base_dir, "branch_deliveries").select(*INVOICE_FIELDS, F.lit("branch").alias(SOURCE_COLUMN))
    return payables.double_billed_invoices(_both(spark, base_dir).unionByName(branch))


def vendor_register_lookalikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered vendors whose names are nearly those of invoiced vendors that the register lacks."""
    return lookalikes.vendor_register_lookalikes(_raw(spark, base_dir), read_table(spark, base_dir, "vendor_register"))


def unusual_invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices whose total lies far outside what their vendor usually bills."""
    return medians.unusual_invoice_totals(_typed(spark, base_dir))


def missing_invoice_accruals(
    spark: SparkSession,
    base_dir: str,
    first: datetime.date = datetime.date(2017, 1, 1),
    last: datetime.date = datetime.date(2024, 6, 30),
) -> DataFrame:
    """Months in which a vendor that bills every month sent no invoice, with the amount to accrue."""
    return accruals.missing_invoice_accruals(_typed(spark, base_dir), first, last)


# Approximate aggregates


def period_invoice_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices and usual totals of every month, quarter and year, told from stored daily summaries alone."""
    return summaries.summarize_calendar(stored(summaries.daily_summaries(_typed(spark, base_dir)), "daily-summaries"))


def approx_vendor_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_vendor_count(_raw(spark, base_dir))


def approx_frequent_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.frequent_vendors(_raw(spark, base_dir))


# Landed files


def late_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.late_landed_files(read_table(spark, base_dir, "invoice_deliveries"))


# Links, name clusters and rejection risk


def invoice_link_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.invoice_link_components(_raw(spark, base_dir))


def vendor_name_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return names.vendor_name_clusters(_raw(spark, base_dir))


def rejection_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open invoices scored by a model trained on the settled invoices of the same extract."""
    return risk.score_open_invoices(_typed(spark, base_dir))
