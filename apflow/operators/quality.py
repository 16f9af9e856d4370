"""Data-quality checks on invoice extracts.

Duplicate detection, spelling variants, parse failures, a per-check count
report and a valid/quarantine split.  Duplicates are found with grouped
counts (combined map-side), never by collecting a group; parse failures
unpivot the text columns in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.functions.amounts import is_bad_amount, parse_amount
from apflow.functions.dates import is_bad_date
from apflow.functions.status import KNOWN_STATUSES, canonical_status, is_status_variant
from apflow.functions.text import normal_form
from apflow.schema import EXTRACT_HEADERS, INVOICE_FIELDS, KEY_FIELD, bind_columns, match_columns, quoted
from apflow.sql_reference import LEGACY_TYPED_SQL, TYPED_CTE, amount_sql, date_sql, strip_sql, typed_select_sql


def exact_duplicate_rows(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring more than once (NULL equal to NULL), with their count."""
    cols = list(columns or raw.columns)
    return (
        raw.groupBy(*[quoted(c) for c in cols])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_invoice_keys(typed: DataFrame) -> DataFrame:
    """Invoice numbers on more than one row, with row and distinct-version counts.

    Versions are counted by grouping on all 17 fields first (NULL equal to
    NULL, NaN equal to NaN), then counting those groups per key.
    """
    versions = typed.where(F.col(KEY_FIELD).isNotNull()).groupBy(*INVOICE_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(KEY_FIELD)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def vendor_name_variants(raw: DataFrame, column: str = "InvoiceVendorName") -> DataFrame:
    """Exact spellings whose normal form (trimmed, lower case) has other spellings too."""
    spellings = (
        raw.where(quoted(column).isNotNull())
        .groupBy(quoted(column).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normal_form(F.col("spelling")))
    )
    shared = spellings.groupBy("normalized").agg(F.count(F.lit(1)).alias("_spellings")).where("_spellings > 1")
    return spellings.join(shared.select("normalized"), "normalized").select("normalized", "spelling", "rows")


def status_variants(raw: DataFrame, column: str = "InvoiceStatusDesc") -> DataFrame:
    """Status texts that equal a known status only after trimming and ignoring case."""
    s = quoted(column)
    return (
        raw.where(s.isNotNull() & is_status_variant(s))
        .groupBy(s.alias("status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_status(F.col("status")))
        .select("status", "canonical", "rows")
    )


def _unpivot_failures(raw: DataFrame, columns: Sequence[str], bad) -> DataFrame:
    """One row per (input row, listed field) whose present text fails ``bad``."""
    binding = bind_columns(raw.columns, [KEY_FIELD, *columns])
    pairs = F.array(
        *[F.struct(F.lit(field).alias("field"), quoted(binding[field]).alias("raw_text")) for field in columns]
    )
    exploded = raw.select(quoted(binding[KEY_FIELD]).alias("invoiceno"), F.explode(pairs).alias("p"))
    return exploded.where(bad(F.col("p.raw_text"))).select("invoiceno", "p.field", "p.raw_text")


def amount_parse_failures(raw: DataFrame) -> DataFrame:
    """Amount texts that are present but parse to NULL, one row per row and column."""
    return _unpivot_failures(raw, ("invoicetotal", "paidamt"), is_bad_amount)


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Date texts that are present but do not parse, one row per row and column."""
    return _unpivot_failures(raw, ("invoicedate", "invoicerecvddate", "approveddate"), is_bad_date)


QUALITY_CHECKS: tuple[str, ...] = (
    "null_invoiceno",
    "repeated_invoiceno",
    "exact_repeat",
    "null_vendor",
    "null_total",
    "bad_total",
    "bad_date",
    "status_variant",
)


def invoice_quality_report(raw: DataFrame) -> DataFrame:
    """Rows failing each of eight checks; every check appears, with 0 if none fail."""
    b = bind_columns(raw.columns)
    c = {f: quoted(b[f]) for f in INVOICE_FIELDS}
    row_checks = raw.agg(
        F.count(F.when(c["invoiceno"].isNull(), 1)).alias("null_invoiceno"),
        F.count(F.when(c["invoicevendorname"].isNull(), 1)).alias("null_vendor"),
        F.count(F.when(c["invoicetotal"].isNull(), 1)).alias("null_total"),
        F.count(F.when(is_bad_amount(c["invoicetotal"]), 1)).alias("bad_total"),
        F.count(F.when(is_bad_date(c["invoicedate"]) | is_bad_date(c["invoicerecvddate"]), 1)).alias("bad_date"),
        F.count(F.when(c["invoicestatusdesc"].isNotNull() & is_status_variant(c["invoicestatusdesc"]), 1)).alias(
            "status_variant"
        ),
    )
    simple = row_checks.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("check"), F.col(k).alias("rows"))
                    for k in ("null_invoiceno", "null_vendor", "null_total", "bad_total", "bad_date", "status_variant")
                ]
            )
        ).alias("r")
    ).select("r.check", "r.rows")
    repeated = (
        raw.where(c["invoiceno"].isNotNull())
        .groupBy(c["invoiceno"].alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("rows"))
        .select(F.lit("repeated_invoiceno").alias("check"), "rows")
    )
    copies = (
        raw.groupBy(*[quoted(col) for col in raw.columns])
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows"))
        .select(F.lit("exact_repeat").alias("check"), "rows")
    )
    return simple.unionByName(repeated).unionByName(copies).select("check", F.col("rows").cast("long"))


QUARANTINE_REASONS: tuple[str, ...] = ("null_invoiceno", "bad_total", "bad_invoice_date", "bad_received_date")


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Typed rows with ``reason``: the first failing check, NULL for a valid row."""
    b = bind_columns(raw.columns)
    reason = (
        F.when(quoted(b["invoiceno"]).isNull(), "null_invoiceno")
        .when(is_bad_amount(quoted(b["invoicetotal"])), "bad_total")
        .when(is_bad_date(quoted(b["invoicedate"])), "bad_invoice_date")
        .when(is_bad_date(quoted(b["invoicerecvddate"])), "bad_received_date")
    )
    return raw.select(
        *[
            parse_amount(quoted(b[f])).alias(f) if f in ("invoicetotal", "paidamt") else quoted(b[f]).alias(f)
            for f in INVOICE_FIELDS
        ],
        reason.alias("reason"),
    )


def key_conflicts(primary: DataFrame, other: DataFrame) -> DataFrame:
    """Invoice numbers in both typed inputs, row counts per side, and whether all rows agree."""
    tagged = primary.select(*INVOICE_FIELDS, F.lit(1).alias("a"), F.lit(0).alias("l")).unionByName(
        other.select(*INVOICE_FIELDS, F.lit(0).alias("a"), F.lit(1).alias("l"))
    )
    versions = tagged.where(F.col(KEY_FIELD).isNotNull()).groupBy(*INVOICE_FIELDS).agg(
        F.sum("a").alias("a"), F.sum("l").alias("l")
    )
    return (
        versions.groupBy(KEY_FIELD)
        .agg(
            F.sum("a").alias("ap_rows"),
            F.sum("l").alias("legacy_rows"),
            (F.count(F.lit(1)) == 1).alias("same_content"),
        )
        .where((F.col("ap_rows") > 0) & (F.col("legacy_rows") > 0))
    )


def schema_binding_rows(extract: str, columns: Sequence[str]) -> list[tuple[str, str | None, str | None]]:
    """How an extract's columns bind to the fields: matched, missing (NULL) or extra (field NULL)."""
    matches = match_columns(columns)
    rows: list[tuple[str, str | None, str | None]] = []
    for f, cs in matches.items():
        if cs:
            rows.extend((extract, f, c) for c in cs)
        else:
            rows.append((extract, f, None))
    bound = {c for cs in matches.values() for c in cs}
    rows.extend((extract, None, c) for c in columns if c not in bound)
    return rows


_RAW = {f: '"' + h + '"' for f, h in zip(INVOICE_FIELDS, EXTRACT_HEADERS)}
_ALL_RAW = ", ".join(_RAW.values())

EXACT_DUPLICATE_ROWS_SQL = f"SELECT {_ALL_RAW}, count(*) AS occurrences FROM ap_invoices GROUP BY ALL HAVING count(*) > 1"

DUPLICATE_INVOICE_KEYS_SQL = TYPED_CTE + (
    "SELECT invoiceno, sum(n) AS rows, count(*) AS versions FROM (SELECT *, count(*) AS n FROM typed "
    "WHERE invoiceno IS NOT NULL GROUP BY ALL) GROUP BY 1 HAVING sum(n) > 1"
)

VENDOR_NAME_VARIANTS_SQL = (
    f"WITH s AS (SELECT InvoiceVendorName AS spelling, lower({strip_sql('InvoiceVendorName')}) AS normalized, "
    "count(*) AS rows FROM ap_invoices WHERE InvoiceVendorName IS NOT NULL GROUP BY 1, 2) "
    "SELECT normalized, spelling, rows FROM s WHERE normalized IN "
    "(SELECT normalized FROM s GROUP BY 1 HAVING count(*) > 1)"
)

_CANON = (
    "CASE " + " ".join(
        f"WHEN lower({strip_sql('InvoiceStatusDesc')}) = '{s.lower()}' THEN '{s}'" for s in KNOWN_STATUSES
    ) + " END"
)

STATUS_VARIANTS_SQL = (
    f"SELECT InvoiceStatusDesc AS status, {_CANON} AS canonical, count(*) AS rows FROM ap_invoices "
    f"WHERE InvoiceStatusDesc NOT IN ('Paid-in-Full', 'Rejected', 'Exception') AND {_CANON} IS NOT NULL GROUP BY 1, 2"
)

AMOUNT_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT InvoiceNo AS invoiceno, '{f}' AS field, {_RAW[f]} AS raw_text FROM ap_invoices "
    f"WHERE {_RAW[f]} IS NOT NULL AND {amount_sql(_RAW[f])} IS NULL"
    for f in ("invoicetotal", "paidamt")
)

DATE_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT InvoiceNo AS invoiceno, '{f}' AS field, {_RAW[f]} AS raw_text FROM ap_invoices "
    f"WHERE {_RAW[f]} IS NOT NULL AND {date_sql(_RAW[f])} IS NULL"
    for f in ("invoicedate", "invoicerecvddate", "approveddate")
)


def _bad_date_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {date_sql(c)} IS NULL)"


INVOICE_QUALITY_REPORT_SQL = (
    "SELECT 'null_invoiceno' AS check, count(*) FILTER (WHERE InvoiceNo IS NULL) AS rows FROM ap_invoices "
    "UNION ALL SELECT 'repeated_invoiceno', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ap_invoices "
    "WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo HAVING count(*) > 1) "
    f"UNION ALL SELECT 'exact_repeat', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM ap_invoices "
    f"GROUP BY {_ALL_RAW}) "
    "UNION ALL SELECT 'null_vendor', count(*) FILTER (WHERE InvoiceVendorName IS NULL) FROM ap_invoices "
    "UNION ALL SELECT 'null_total', count(*) FILTER (WHERE InvoiceTotal IS NULL) FROM ap_invoices "
    f"UNION ALL SELECT 'bad_total', count(*) FILTER (WHERE InvoiceTotal IS NOT NULL AND "
    f"{amount_sql(_RAW['invoicetotal'])} IS NULL) FROM ap_invoices "
    f"UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE {_bad_date_sql(_RAW['invoicedate'])} OR "
    f"{_bad_date_sql(_RAW['invoicerecvddate'])}) FROM ap_invoices "
    f"UNION ALL SELECT 'status_variant', count(*) FILTER (WHERE InvoiceStatusDesc NOT IN "
    f"('Paid-in-Full', 'Rejected', 'Exception') AND {_CANON} IS NOT NULL) FROM ap_invoices"
)

_TYPED_WITH_RAW = typed_select_sql(
    "ap_invoices", extra='"InvoiceTotal" AS raw_total, "InvoiceDate" AS raw_i, "InvoiceRecvdDate" AS raw_r'
)

QUARANTINE_INVALID_INVOICES_SQL = (
    f"SELECT * EXCLUDE (raw_total, raw_i, raw_r), CASE WHEN invoiceno IS NULL THEN 'null_invoiceno' "
    f"WHEN raw_total IS NOT NULL AND invoicetotal IS NULL THEN 'bad_total' "
    f"WHEN {_bad_date_sql('raw_i')} THEN 'bad_invoice_date' "
    f"WHEN {_bad_date_sql('raw_r')} THEN 'bad_received_date' END AS reason FROM ({_TYPED_WITH_RAW})"
)

CROSS_EXTRACT_KEY_CONFLICTS_SQL = (
    f"WITH a AS ({typed_select_sql('ap_invoices')}), "
    f"l AS (SELECT * EXCLUDE (source_system) FROM ({LEGACY_TYPED_SQL})), "
    "t AS (SELECT *, 1 AS x, 0 AS y FROM a UNION ALL SELECT *, 0, 1 FROM l), "
    "v AS (SELECT * EXCLUDE (x, y), sum(x) AS x, sum(y) AS y FROM t WHERE invoiceno IS NOT NULL GROUP BY ALL) "
    "SELECT invoiceno, sum(x) AS ap_rows, sum(y) AS legacy_rows, count(*) = 1 AS same_content FROM v "
    "GROUP BY 1 HAVING sum(x) > 0 AND sum(y) > 0"
)
