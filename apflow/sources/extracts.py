"""Invoice extracts: CSV scans, stored tables, and conforming to the typed record.

An extract hands over every field as text.  ``typed_invoices`` binds its
columns to the 17 invoice fields by name ignoring case, keeps the 15 text
fields unchanged and parses the two amounts by the amount rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apflow.functions.amounts import parse_amount
from apflow.schema import AMOUNT_FIELDS, INVOICE_FIELDS, bind_raw

SOURCE_COLUMN = "source_system"
PRIMARY_SOURCE = "ap"
LEGACY_SOURCE_COLUMN = "SOURCE_SYSTEM"


def read_invoice_csv(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Scan invoice CSV files with a header row; every column is read as text.

    Spark's CSV defaults apply (empty fields become NULL, quote ``"``); callers
    may pass further reader options.  No type inference is done, so the scan
    needs no extra pass over the data.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "false")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def typed_invoices(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bind an extract to the 17 fields and parse the amounts.

    One row per input row; fields in lower case and declaration order; bad
    amounts become NULL and the row stays.  ``keep`` carries extra columns.
    Raises ``SchemaBindingError`` while building the plan if a field is
    missing or matched by two columns.
    """
    bound = bind_raw(raw, INVOICE_FIELDS, keep)
    return bound.select(
        *[parse_amount(F.col(f)).alias(f) if f in AMOUNT_FIELDS else F.col(f) for f in INVOICE_FIELDS],
        *[F.col(f"`{k}`") for k in keep],
    )


def conform_legacy(raw: DataFrame) -> DataFrame:
    """The legacy extract as typed invoices; its extra columns are dropped."""
    return typed_invoices(raw)


def all_extracts(primary_raw: DataFrame, legacy_raw: DataFrame) -> DataFrame:
    """Both extracts as one typed dataset with the exporting system of each row.

    Rows of the primary extract get ``source_system = 'ap'``; legacy rows keep
    their own ``SOURCE_SYSTEM``.  Nothing is deduplicated.
    """
    primary = typed_invoices(primary_raw).withColumn(SOURCE_COLUMN, F.lit(PRIMARY_SOURCE))
    legacy_col = _find_column(legacy_raw.columns, LEGACY_SOURCE_COLUMN)
    legacy = typed_invoices(legacy_raw, keep=[legacy_col]).withColumnRenamed(legacy_col, SOURCE_COLUMN)
    return primary.unionByName(legacy.select(*INVOICE_FIELDS, SOURCE_COLUMN))


def _find_column(columns: Sequence[str], name: str) -> str:
    hits = [c for c in columns if c.lower() == name.lower()]
    if len(hits) != 1:
        raise ValueError(f"expected one column named {name!r} ignoring case, found {hits}")
    return hits[0]
