"""Reference SQL for DuckDB that states what the queries return.

Each query module keeps a top-level ``*_SQL`` constant written against views
named like the stored tables (``ap_invoices``, ``legacy_invoice_extract``,
``invoice_store``, ...).  The constants are independent restatements of the
rules in plain SQL, used by the test suite to check the Spark plans.  The
helpers here spell the shared text rules (amounts, dates, white space) in
DuckDB's dialect.
"""

from __future__ import annotations

from apflow.schema import AMOUNT_FIELDS, EXTRACT_HEADERS, INVOICE_FIELDS

SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\p{Z}]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def amount_sql(x: str) -> str:
    t = f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
        f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) "
        f"WHEN lower({t}) = 'nan' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '\\+?(inf|infinity)') THEN 'Infinity'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-(inf|infinity)') THEN '-Infinity'::DOUBLE END)"
    )


def date_sql(x: str) -> str:
    parts = []
    for sep in ("/", "-"):
        pat = f"^[ \\t]*([0-9]+){sep}[ \\t]*([0-9]+){sep}[ \\t]*([0-9]+)"
        month, day, year = (f"TRY_CAST(regexp_extract({x}, '{pat}', {i}) AS INTEGER)" for i in (1, 2, 3))
        parts.append(f"WHEN regexp_matches({x}, '{pat}') THEN TRY(make_date({year}, {month}, {day}))")
    return "(CASE " + " ".join(parts) + " END)"


def typed_select_sql(source: str, columns: dict[str, str] | None = None, extra: str = "") -> str:
    """SELECT binding a raw extract's columns to the typed fields."""
    columns = columns or dict(zip(INVOICE_FIELDS, EXTRACT_HEADERS))
    items = []
    for f in INVOICE_FIELDS:
        c = '"' + columns[f] + '"'
        items.append(f"{amount_sql(c)} AS {f}" if f in AMOUNT_FIELDS else f"{c} AS {f}")
    return "SELECT " + ", ".join(items) + (", " + extra if extra else "") + f" FROM {source}"


# The typed invoices of the primary extract, and the same as a CTE prefix named ``typed``.
TYPED_SQL = typed_select_sql("ap_invoices")
TYPED_CTE = f"WITH typed AS ({TYPED_SQL})\n"

LEGACY_TYPED_SQL = typed_select_sql(
    "legacy_invoice_extract", {f: f.upper() for f in INVOICE_FIELDS}, extra='"SOURCE_SYSTEM" AS source_system'
)

# CTE prefix: both extracts typed, with their source system, as ``all_typed``.
ALL_TYPED_CTE = (
    f"WITH all_typed AS ({typed_select_sql('ap_invoices', extra=chr(39) + 'ap' + chr(39) + ' AS source_system')}"
    f" UNION ALL {LEGACY_TYPED_SQL})\n"
)
